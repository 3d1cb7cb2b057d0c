-- Study complaint totals per borough (from the tract's county), year and category, zeros included.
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
),
study AS (
  SELECT CMPLNT_NUM, CAST(year(try_strptime(CMPLNT_FR_DT, '%m/%d/%Y')) AS INTEGER) AS year, OFNS_DESC,
         Latitude, Longitude
  FROM complaints
  WHERE OFNS_DESC IN ('FELONY ASSAULT', 'ROBBERY', 'BURGLARY', 'PETIT LARCENY', 'GRAND LARCENY',
                      'GRAND LARCENY OF MOTOR VEHICLE')
    AND regexp_full_match(CMPLNT_FR_DT, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    AND year(try_strptime(CMPLNT_FR_DT, '%m/%d/%Y')) BETWEEN 2006 AND 2019
    AND Latitude IS NOT NULL AND Longitude IS NOT NULL
    AND Latitude BETWEEN 40 AND 41 AND Longitude BETWEEN -75 AND -73
),
rings AS (SELECT GEOID, unnest(flatten(geometry.parts)) AS ring FROM land),
raw_edges AS (
  SELECT GEOID, ring[i].x AS x1, ring[i].y AS y1,
         ring[(i % len(ring)) + 1].x AS x2, ring[(i % len(ring)) + 1].y AS y2
  FROM (SELECT GEOID, ring, unnest(range(1, len(ring) + 1)) AS i FROM rings)
),
edges AS (
  SELECT GEOID,
         CASE WHEN y1 < y2 OR (y1 = y2 AND x1 <= x2) THEN x1 ELSE x2 END AS ax,
         CASE WHEN y1 < y2 OR (y1 = y2 AND x1 <= x2) THEN y1 ELSE y2 END AS ay,
         CASE WHEN y1 < y2 OR (y1 = y2 AND x1 <= x2) THEN x2 ELSE x1 END AS bx,
         CASE WHEN y1 < y2 OR (y1 = y2 AND x1 <= x2) THEN y2 ELSE y1 END AS by_
  FROM raw_edges WHERE NOT (x1 = x2 AND y1 = y2)
),
boxes AS (
  SELECT GEOID, min(least(ax, bx)) AS minx, max(greatest(ax, bx)) AS maxx, min(ay) AS miny, max(by_) AS maxy
  FROM edges GROUP BY GEOID
),
pts AS (SELECT *, row_number() OVER () AS rid FROM study),
cand AS (
  SELECT p.rid, b.GEOID, p.Longitude AS px, p.Latitude AS py
  FROM pts p JOIN boxes b ON p.Longitude BETWEEN b.minx AND b.maxx AND p.Latitude BETWEEN b.miny AND b.maxy
),
tested AS (
  SELECT c.rid, c.GEOID,
         bool_or((bx - ax) * (py - ay) - (by_ - ay) * (px - ax) = 0
                 AND py BETWEEN ay AND by_ AND px BETWEEN least(ax, bx) AND greatest(ax, bx)) AS on_boundary,
         sum(CASE WHEN ay <= py AND py < by_ AND (bx - ax) * (py - ay) - (by_ - ay) * (px - ax) > 0
                  THEN 1 ELSE 0 END) AS crossings
  FROM cand c JOIN edges e ON c.GEOID = e.GEOID
  GROUP BY c.rid, c.GEOID
),
pairs AS (
  SELECT p.CMPLNT_NUM, p.year, p.OFNS_DESC, t.GEOID
  FROM tested t JOIN pts p ON p.rid = t.rid
  WHERE t.on_boundary OR t.crossings % 2 = 1
),
counts AS (SELECT GEOID, year, OFNS_DESC, count(*) AS n FROM pairs GROUP BY ALL),
land_borough AS (SELECT DISTINCT GEOID, borough FROM land),
totals AS (
  SELECT l.borough, c.year, c.OFNS_DESC, sum(c.n) AS n
  FROM counts c JOIN land_borough l ON c.GEOID = l.GEOID GROUP BY ALL
),
grid AS (
  SELECT b.borough, y.year, c.OFNS_DESC
  FROM (SELECT DISTINCT borough FROM land) b,
       (SELECT unnest(range(2006, 2020)) AS year) y,
       (SELECT unnest(['FELONY ASSAULT', 'ROBBERY', 'BURGLARY', 'PETIT LARCENY', 'GRAND LARCENY', 'GRAND LARCENY OF MOTOR VEHICLE']) AS OFNS_DESC) c
)
SELECT g.borough || '_' || CAST(g.year AS VARCHAR) AS borough_year, g.borough, CAST(g.year AS INTEGER) AS year,
       g.OFNS_DESC, CAST(coalesce(t.n, 0) AS BIGINT) AS crime_count
FROM grid g LEFT JOIN totals t ON g.borough = t.borough AND g.year = t.year AND g.OFNS_DESC = t.OFNS_DESC
