CASE WHEN depth < 70 THEN 'Shallow' WHEN depth < 300 THEN 'Intermediate' ELSE 'Deep' END
