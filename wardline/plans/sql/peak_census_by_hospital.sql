-- Peak occupancy, the earliest day reaching it and mean occupancy per hospital.
-- uses: _census
SELECT hospital_id, CAST(max(occupied) AS BIGINT) AS peak_occupied,
       min(day) FILTER (WHERE occupied = (SELECT max(c2.occupied) FROM census c2 WHERE c2.hospital_id = census.hospital_id)) AS peak_day,
       avg(occupied) AS mean_occupied
FROM census GROUP BY hospital_id
