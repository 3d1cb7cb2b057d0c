-- Which standardised tract ids are land tracts, and which appear in each survey batch.
WITH land_rows AS (
  SELECT lpad(trim(CAST(GEOID AS VARCHAR)), CAST(greatest(length(trim(CAST(GEOID AS VARCHAR))), 11) AS INTEGER), '0') AS GEOID,
         AREALAND
  FROM tracts
),
water AS (SELECT DISTINCT GEOID FROM land_rows WHERE AREALAND = 0),
land AS (SELECT DISTINCT GEOID FROM land_rows WHERE GEOID NOT IN (SELECT GEOID FROM water)),
s1 AS (SELECT DISTINCT lpad(trim(state || county || tract), CAST(greatest(length(trim(state || county || tract)), 11) AS INTEGER), '0') AS GEOID FROM acs_batch1),
s2 AS (SELECT DISTINCT lpad(trim(state || county || tract), CAST(greatest(length(trim(state || county || tract)), 11) AS INTEGER), '0') AS GEOID FROM acs_batch2),
ids AS (SELECT GEOID FROM land UNION SELECT GEOID FROM s1 UNION SELECT GEOID FROM s2)
SELECT i.GEOID,
       i.GEOID IN (SELECT GEOID FROM land) AS in_land_tracts,
       i.GEOID IN (SELECT GEOID FROM s1) AS in_batch1,
       i.GEOID IN (SELECT GEOID FROM s2) AS in_batch2
FROM ids i
