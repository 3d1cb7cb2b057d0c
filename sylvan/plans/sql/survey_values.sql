-- Every coded estimate of both survey batches as a number, junk and sentinel codes null.
WITH s1 AS (SELECT lpad(trim(state || county || tract), CAST(greatest(length(trim(state || county || tract)), 11) AS INTEGER), '0') AS GEOID, COLUMNS('.*E$') FROM acs_batch1),
s2 AS (SELECT lpad(trim(state || county || tract), CAST(greatest(length(trim(state || county || tract)), 11) AS INTEGER), '0') AS GEOID, COLUMNS('.*E$') FROM acs_batch2),
l1 AS (SELECT * FROM s1 UNPIVOT INCLUDE NULLS (raw FOR variable IN (COLUMNS('.*E$')))),
l2 AS (SELECT * FROM s2 UNPIVOT INCLUDE NULLS (raw FOR variable IN (COLUMNS('.*E$'))))
SELECT GEOID, 1 AS batch, variable, CASE WHEN isfinite(TRY_CAST(trim(raw) AS DOUBLE)) AND TRY_CAST(trim(raw) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(raw) AS DOUBLE) END AS value FROM l1
UNION ALL
SELECT GEOID, 2 AS batch, variable, CASE WHEN isfinite(TRY_CAST(trim(raw) AS DOUBLE)) AND TRY_CAST(trim(raw) AS DOUBLE) NOT IN (-666666666, -999999999, -888888888, -222222222) THEN TRY_CAST(trim(raw) AS DOUBLE) END AS value FROM l2
