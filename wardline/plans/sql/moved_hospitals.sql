-- Known hospitals reported at another position than the stored one.
-- uses: _cleaning, _staged
, stored AS (
  SELECT * FROM (SELECT rtrim(lower(hospital_name), ' ') AS k, hospital_id, hospital_latitude AS slat, hospital_longitude AS slon,
                        row_number() OVER (PARTITION BY rtrim(lower(hospital_name), ' ') ORDER BY hospital_id) AS rn
                 FROM wh_hospitals WHERE hospital_id <> -1 AND hospital_name IS NOT NULL) WHERE rn = 1
)
SELECT st.hospital_id, s.hospital_latitude, s.hospital_longitude, count(*) AS rows
FROM staged s JOIN stored st ON st.k = rtrim(lower(s.hospital), ' ')
WHERE s.hospital IS NOT NULL AND s.hospital <> '' AND s.hospital_latitude IS NOT NULL AND s.hospital_longitude IS NOT NULL
  AND NOT (s.hospital_latitude IS NOT DISTINCT FROM st.slat AND s.hospital_longitude IS NOT DISTINCT FROM st.slon)
GROUP BY 1, 2, 3
