SELECT * REPLACE (longitude * 1 AS longitude, latitude * 1 AS latitude) FROM towns
