-- Whether the event called e matches the saved search called s.
NOT coalesce(greatest(
    isnan(s.min_magnitude), isnan(s.max_magnitude), isnan(s.west), isnan(s.south), isnan(s.east), isnan(s.north)
), false)
AND (s.start_ms IS NULL OR e.timestamp >= s.start_ms)
AND (s.end_ms IS NULL OR e.timestamp < s.end_ms)
AND (s.min_magnitude IS NULL OR (NOT isnan(e.magnitude) AND e.magnitude >= s.min_magnitude))
AND (s.max_magnitude IS NULL OR (NOT isnan(e.magnitude) AND e.magnitude < s.max_magnitude))
AND (s.south IS NULL OR (NOT isnan(e.latitude) AND e.latitude >= s.south))
AND (s.north IS NULL OR (NOT isnan(e.latitude) AND e.latitude <= s.north))
AND (coalesce(s.west, s.east) IS NULL OR NOT isnan(e.longitude))
AND CASE WHEN s.west > s.east THEN e.longitude >= s.west OR e.longitude <= s.east
         ELSE (s.west IS NULL OR e.longitude >= s.west) AND (s.east IS NULL OR e.longitude <= s.east) END
