-- Eight demographic features per batch-1 tract; batch-2 estimates join by tract id.
WITH b1 AS (
  SELECT lpad(trim(state || county || tract), CAST(greatest(length(trim(state || county || tract)), 11) AS INTEGER), '0') AS GEOID,
         CASE WHEN isfinite(TRY_CAST(trim(B19013_001E) AS DOUBLE)) AND TRY_CAST(trim(B19013_001E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B19013_001E) AS DOUBLE) END AS B19013_001E,
         CASE WHEN isfinite(TRY_CAST(trim(B17001_002E) AS DOUBLE)) AND TRY_CAST(trim(B17001_002E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B17001_002E) AS DOUBLE) END AS B17001_002E,
         CASE WHEN isfinite(TRY_CAST(trim(B17001_001E) AS DOUBLE)) AND TRY_CAST(trim(B17001_001E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B17001_001E) AS DOUBLE) END AS B17001_001E,
         CASE WHEN isfinite(TRY_CAST(trim(B02001_002E) AS DOUBLE)) AND TRY_CAST(trim(B02001_002E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B02001_002E) AS DOUBLE) END AS B02001_002E,
         CASE WHEN isfinite(TRY_CAST(trim(B02001_003E) AS DOUBLE)) AND TRY_CAST(trim(B02001_003E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B02001_003E) AS DOUBLE) END AS B02001_003E,
         CASE WHEN isfinite(TRY_CAST(trim(B03002_012E) AS DOUBLE)) AND TRY_CAST(trim(B03002_012E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B03002_012E) AS DOUBLE) END AS B03002_012E,
         CASE WHEN isfinite(TRY_CAST(trim(B01001_001E) AS DOUBLE)) AND TRY_CAST(trim(B01001_001E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B01001_001E) AS DOUBLE) END AS B01001_001E,
         CASE WHEN isfinite(TRY_CAST(trim(B01003_001E) AS DOUBLE)) AND TRY_CAST(trim(B01003_001E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B01003_001E) AS DOUBLE) END AS B01003_001E,
         CASE WHEN isfinite(TRY_CAST(trim(B15002_001E) AS DOUBLE)) AND TRY_CAST(trim(B15002_001E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B15002_001E) AS DOUBLE) END AS B15002_001E,
         CASE WHEN isfinite(TRY_CAST(trim(B15002_015E) AS DOUBLE)) AND TRY_CAST(trim(B15002_015E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B15002_015E) AS DOUBLE) END AS B15002_015E,
         CASE WHEN isfinite(TRY_CAST(trim(B15002_016E) AS DOUBLE)) AND TRY_CAST(trim(B15002_016E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B15002_016E) AS DOUBLE) END AS B15002_016E,
         CASE WHEN isfinite(TRY_CAST(trim(B15002_017E) AS DOUBLE)) AND TRY_CAST(trim(B15002_017E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B15002_017E) AS DOUBLE) END AS B15002_017E,
         CASE WHEN isfinite(TRY_CAST(trim(B15002_018E) AS DOUBLE)) AND TRY_CAST(trim(B15002_018E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B15002_018E) AS DOUBLE) END AS B15002_018E,
         CASE WHEN isfinite(TRY_CAST(trim(B15002_032E) AS DOUBLE)) AND TRY_CAST(trim(B15002_032E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B15002_032E) AS DOUBLE) END AS B15002_032E,
         CASE WHEN isfinite(TRY_CAST(trim(B15002_033E) AS DOUBLE)) AND TRY_CAST(trim(B15002_033E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B15002_033E) AS DOUBLE) END AS B15002_033E,
         CASE WHEN isfinite(TRY_CAST(trim(B15002_034E) AS DOUBLE)) AND TRY_CAST(trim(B15002_034E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B15002_034E) AS DOUBLE) END AS B15002_034E,
         CASE WHEN isfinite(TRY_CAST(trim(B15002_035E) AS DOUBLE)) AND TRY_CAST(trim(B15002_035E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B15002_035E) AS DOUBLE) END AS B15002_035E
  FROM acs_batch1
),
b2 AS (
  SELECT lpad(trim(state || county || tract), CAST(greatest(length(trim(state || county || tract)), 11) AS INTEGER), '0') AS GEOID,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_006E) AS DOUBLE)) AND TRY_CAST(trim(B23001_006E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_006E) AS DOUBLE) END AS B23001_006E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_013E) AS DOUBLE)) AND TRY_CAST(trim(B23001_013E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_013E) AS DOUBLE) END AS B23001_013E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_020E) AS DOUBLE)) AND TRY_CAST(trim(B23001_020E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_020E) AS DOUBLE) END AS B23001_020E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_027E) AS DOUBLE)) AND TRY_CAST(trim(B23001_027E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_027E) AS DOUBLE) END AS B23001_027E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_034E) AS DOUBLE)) AND TRY_CAST(trim(B23001_034E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_034E) AS DOUBLE) END AS B23001_034E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_041E) AS DOUBLE)) AND TRY_CAST(trim(B23001_041E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_041E) AS DOUBLE) END AS B23001_041E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_048E) AS DOUBLE)) AND TRY_CAST(trim(B23001_048E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_048E) AS DOUBLE) END AS B23001_048E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_055E) AS DOUBLE)) AND TRY_CAST(trim(B23001_055E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_055E) AS DOUBLE) END AS B23001_055E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_062E) AS DOUBLE)) AND TRY_CAST(trim(B23001_062E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_062E) AS DOUBLE) END AS B23001_062E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_069E) AS DOUBLE)) AND TRY_CAST(trim(B23001_069E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_069E) AS DOUBLE) END AS B23001_069E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_092E) AS DOUBLE)) AND TRY_CAST(trim(B23001_092E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_092E) AS DOUBLE) END AS B23001_092E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_099E) AS DOUBLE)) AND TRY_CAST(trim(B23001_099E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_099E) AS DOUBLE) END AS B23001_099E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_106E) AS DOUBLE)) AND TRY_CAST(trim(B23001_106E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_106E) AS DOUBLE) END AS B23001_106E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_113E) AS DOUBLE)) AND TRY_CAST(trim(B23001_113E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_113E) AS DOUBLE) END AS B23001_113E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_120E) AS DOUBLE)) AND TRY_CAST(trim(B23001_120E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_120E) AS DOUBLE) END AS B23001_120E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_127E) AS DOUBLE)) AND TRY_CAST(trim(B23001_127E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_127E) AS DOUBLE) END AS B23001_127E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_134E) AS DOUBLE)) AND TRY_CAST(trim(B23001_134E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_134E) AS DOUBLE) END AS B23001_134E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_141E) AS DOUBLE)) AND TRY_CAST(trim(B23001_141E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_141E) AS DOUBLE) END AS B23001_141E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_148E) AS DOUBLE)) AND TRY_CAST(trim(B23001_148E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_148E) AS DOUBLE) END AS B23001_148E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_155E) AS DOUBLE)) AND TRY_CAST(trim(B23001_155E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_155E) AS DOUBLE) END AS B23001_155E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_008E) AS DOUBLE)) AND TRY_CAST(trim(B23001_008E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_008E) AS DOUBLE) END AS B23001_008E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_015E) AS DOUBLE)) AND TRY_CAST(trim(B23001_015E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_015E) AS DOUBLE) END AS B23001_015E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_022E) AS DOUBLE)) AND TRY_CAST(trim(B23001_022E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_022E) AS DOUBLE) END AS B23001_022E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_029E) AS DOUBLE)) AND TRY_CAST(trim(B23001_029E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_029E) AS DOUBLE) END AS B23001_029E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_036E) AS DOUBLE)) AND TRY_CAST(trim(B23001_036E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_036E) AS DOUBLE) END AS B23001_036E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_043E) AS DOUBLE)) AND TRY_CAST(trim(B23001_043E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_043E) AS DOUBLE) END AS B23001_043E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_050E) AS DOUBLE)) AND TRY_CAST(trim(B23001_050E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_050E) AS DOUBLE) END AS B23001_050E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_057E) AS DOUBLE)) AND TRY_CAST(trim(B23001_057E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_057E) AS DOUBLE) END AS B23001_057E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_064E) AS DOUBLE)) AND TRY_CAST(trim(B23001_064E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_064E) AS DOUBLE) END AS B23001_064E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_071E) AS DOUBLE)) AND TRY_CAST(trim(B23001_071E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_071E) AS DOUBLE) END AS B23001_071E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_094E) AS DOUBLE)) AND TRY_CAST(trim(B23001_094E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_094E) AS DOUBLE) END AS B23001_094E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_101E) AS DOUBLE)) AND TRY_CAST(trim(B23001_101E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_101E) AS DOUBLE) END AS B23001_101E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_108E) AS DOUBLE)) AND TRY_CAST(trim(B23001_108E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_108E) AS DOUBLE) END AS B23001_108E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_115E) AS DOUBLE)) AND TRY_CAST(trim(B23001_115E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_115E) AS DOUBLE) END AS B23001_115E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_122E) AS DOUBLE)) AND TRY_CAST(trim(B23001_122E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_122E) AS DOUBLE) END AS B23001_122E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_129E) AS DOUBLE)) AND TRY_CAST(trim(B23001_129E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_129E) AS DOUBLE) END AS B23001_129E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_136E) AS DOUBLE)) AND TRY_CAST(trim(B23001_136E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_136E) AS DOUBLE) END AS B23001_136E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_143E) AS DOUBLE)) AND TRY_CAST(trim(B23001_143E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_143E) AS DOUBLE) END AS B23001_143E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_150E) AS DOUBLE)) AND TRY_CAST(trim(B23001_150E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_150E) AS DOUBLE) END AS B23001_150E,
         CASE WHEN isfinite(TRY_CAST(trim(B23001_157E) AS DOUBLE)) AND TRY_CAST(trim(B23001_157E) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(B23001_157E) AS DOUBLE) END AS B23001_157E
  FROM acs_batch2
)
SELECT b1.GEOID,
       b1.B19013_001E AS median_hh_income,
       CASE WHEN (b1.B17001_001E) <> 0 THEN (b1.B17001_002E) / (b1.B17001_001E) END AS poverty_rate,
       b1.B01003_001E AS total_population,
       CASE WHEN (b1.B01001_001E) <> 0 THEN (b1.B02001_002E) / (b1.B01001_001E) END AS share_white,
       CASE WHEN (b1.B01001_001E) <> 0 THEN (b1.B02001_003E) / (b1.B01001_001E) END AS share_black,
       CASE WHEN (b1.B01001_001E) <> 0 THEN (b1.B03002_012E) / (b1.B01001_001E) END AS share_hispanic,
       CASE WHEN (b1.B15002_001E) <> 0 THEN (b1.B15002_015E + b1.B15002_016E + b1.B15002_017E + b1.B15002_018E + b1.B15002_032E + b1.B15002_033E + b1.B15002_034E + b1.B15002_035E) / (b1.B15002_001E) END AS share_ba_plus,
       CASE WHEN (coalesce(b2.B23001_006E, 0) + coalesce(b2.B23001_013E, 0) + coalesce(b2.B23001_020E, 0) + coalesce(b2.B23001_027E, 0) + coalesce(b2.B23001_034E, 0) + coalesce(b2.B23001_041E, 0) + coalesce(b2.B23001_048E, 0) + coalesce(b2.B23001_055E, 0) + coalesce(b2.B23001_062E, 0) + coalesce(b2.B23001_069E, 0) + coalesce(b2.B23001_092E, 0) + coalesce(b2.B23001_099E, 0) + coalesce(b2.B23001_106E, 0) + coalesce(b2.B23001_113E, 0) + coalesce(b2.B23001_120E, 0) + coalesce(b2.B23001_127E, 0) + coalesce(b2.B23001_134E, 0) + coalesce(b2.B23001_141E, 0) + coalesce(b2.B23001_148E, 0) + coalesce(b2.B23001_155E, 0)) <> 0 THEN (coalesce(b2.B23001_008E, 0) + coalesce(b2.B23001_015E, 0) + coalesce(b2.B23001_022E, 0) + coalesce(b2.B23001_029E, 0) + coalesce(b2.B23001_036E, 0) + coalesce(b2.B23001_043E, 0) + coalesce(b2.B23001_050E, 0) + coalesce(b2.B23001_057E, 0) + coalesce(b2.B23001_064E, 0) + coalesce(b2.B23001_071E, 0) + coalesce(b2.B23001_094E, 0) + coalesce(b2.B23001_101E, 0) + coalesce(b2.B23001_108E, 0) + coalesce(b2.B23001_115E, 0) + coalesce(b2.B23001_122E, 0) + coalesce(b2.B23001_129E, 0) + coalesce(b2.B23001_136E, 0) + coalesce(b2.B23001_143E, 0) + coalesce(b2.B23001_150E, 0) + coalesce(b2.B23001_157E, 0)) / (coalesce(b2.B23001_006E, 0) + coalesce(b2.B23001_013E, 0) + coalesce(b2.B23001_020E, 0) + coalesce(b2.B23001_027E, 0) + coalesce(b2.B23001_034E, 0) + coalesce(b2.B23001_041E, 0) + coalesce(b2.B23001_048E, 0) + coalesce(b2.B23001_055E, 0) + coalesce(b2.B23001_062E, 0) + coalesce(b2.B23001_069E, 0) + coalesce(b2.B23001_092E, 0) + coalesce(b2.B23001_099E, 0) + coalesce(b2.B23001_106E, 0) + coalesce(b2.B23001_113E, 0) + coalesce(b2.B23001_120E, 0) + coalesce(b2.B23001_127E, 0) + coalesce(b2.B23001_134E, 0) + coalesce(b2.B23001_141E, 0) + coalesce(b2.B23001_148E, 0) + coalesce(b2.B23001_155E, 0)) END AS unemp_rate
FROM b1 LEFT JOIN b2 ON b1.GEOID = b2.GEOID
