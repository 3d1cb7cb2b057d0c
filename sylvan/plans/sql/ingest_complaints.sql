-- Study complaints: category, month/day/four-digit-year date in 2006-2019, coordinates in the box.
WITH study AS (
  SELECT CMPLNT_NUM, CAST(year(try_strptime(CMPLNT_FR_DT, '%m/%d/%Y')) AS INTEGER) AS year, OFNS_DESC,
         Latitude, Longitude
  FROM complaints
  WHERE OFNS_DESC IN ('FELONY ASSAULT', 'ROBBERY', 'BURGLARY', 'PETIT LARCENY', 'GRAND LARCENY',
                      'GRAND LARCENY OF MOTOR VEHICLE')
    AND regexp_full_match(CMPLNT_FR_DT, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    AND year(try_strptime(CMPLNT_FR_DT, '%m/%d/%Y')) BETWEEN 2006 AND 2019
    AND Latitude IS NOT NULL AND Longitude IS NOT NULL
    AND Latitude BETWEEN 40 AND 41 AND Longitude BETWEEN -75 AND -73
)
SELECT CMPLNT_NUM, year, OFNS_DESC, Latitude, Longitude FROM study
