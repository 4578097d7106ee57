-- Each city id's last line.
SELECT id_localita AS id_location, localita AS city_name, prov AS province, lat, lon,
    count(*) OVER (PARTITION BY id_localita) AS n_lines
FROM cities
WHERE id_localita IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY id_localita)
