CASE WHEN magnitude < 2 THEN 'Micro' WHEN magnitude < 4 THEN 'Minor' WHEN magnitude < 5 THEN 'Light'
     WHEN magnitude < 6 THEN 'Moderate' WHEN magnitude < 7 THEN 'Strong' WHEN magnitude < 8 THEN 'Major'
     ELSE 'Great' END
