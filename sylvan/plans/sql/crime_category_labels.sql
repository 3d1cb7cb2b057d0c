-- Display label per offence description found, with its row count.
SELECT OFNS_DESC, CASE OFNS_DESC WHEN 'FELONY ASSAULT' THEN 'Felony Assault' WHEN 'ROBBERY' THEN 'Robbery' WHEN 'BURGLARY' THEN 'Burglary' WHEN 'PETIT LARCENY' THEN 'Petit Larceny' WHEN 'GRAND LARCENY' THEN 'Grand Larceny' WHEN 'GRAND LARCENY OF MOTOR VEHICLE' THEN 'Grand Larceny' || chr(10) || 'of Motor Vehicle' ELSE OFNS_DESC END AS label, count(*) AS rows FROM complaints WHERE OFNS_DESC IS NOT NULL GROUP BY OFNS_DESC
