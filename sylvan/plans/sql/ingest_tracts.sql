-- Land tracts: padded ids, boroughs, every row of a water GEOID removed.
WITH land_rows AS (
  SELECT lpad(trim(CAST(GEOID AS VARCHAR)), CAST(greatest(length(trim(CAST(GEOID AS VARCHAR))), 11) AS INTEGER), '0') AS GEOID,
         COUNTY, AREALAND, AREAWATER, geometry
  FROM tracts
),
water AS (SELECT DISTINCT GEOID FROM land_rows WHERE AREALAND = 0),
land AS (
  SELECT l.*, CASE COUNTY WHEN '005' THEN 'Bronx' WHEN '047' THEN 'Brooklyn' WHEN '061' THEN 'Manhattan'
                          WHEN '081' THEN 'Queens' WHEN '085' THEN 'Staten Island' END AS borough
  FROM land_rows l WHERE GEOID NOT IN (SELECT GEOID FROM water)
)
SELECT GEOID, COUNTY, borough, AREALAND, AREAWATER, geometry FROM land
