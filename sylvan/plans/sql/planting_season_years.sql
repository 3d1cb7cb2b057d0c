-- Planting year: first run of digits in the season plus 2000.
SELECT site_id, plnt_seas, s AS planting_year, s >= 2007 AS in_programme FROM (SELECT site_id, plnt_seas, CAST(nullif(regexp_extract(plnt_seas, '([0-9]+)', 1), '') AS INTEGER) + 2000 AS s FROM plantings)
