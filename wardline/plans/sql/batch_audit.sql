-- Per upload: raw, duplicate, rejected, consolidated, kept and staged rows.
-- uses: _cleaning
SELECT r.upload_id, r.raw_rows,
       r.raw_rows - coalesce(g.groups, 0) AS duplicate_rows,
       CASE WHEN coalesce(g.columns_ok, false) THEN g.rejected ELSE 0 END AS rejected_rows,
       CASE WHEN coalesce(g.columns_ok, false) THEN g.groups - g.rejected - coalesce(k.kept, 0) ELSE 0 END AS consolidated_rows,
       CASE WHEN coalesce(g.columns_ok, false) THEN coalesce(k.kept, 0) ELSE 0 END AS kept_rows,
       CASE WHEN coalesce(g.columns_ok, false) AND NOT EXISTS (SELECT 1 FROM collisions c WHERE c.upload_id = r.upload_id) THEN coalesce(k.kept, 0) ELSE 0 END AS staged_rows,
       CASE WHEN coalesce(g.columns_ok, false) AND NOT EXISTS (SELECT 1 FROM collisions c WHERE c.upload_id = r.upload_id) THEN coalesce(k.kept, 0) ELSE 0 END > 0 AS passed
FROM (SELECT upload_id, count(*) AS raw_rows FROM upload_rows GROUP BY 1) r
LEFT JOIN (SELECT upload_id, count(*) AS groups, count(*) FILTER (WHERE len(null_columns) > 0) AS rejected, bool_or(columns_ok) AS columns_ok FROM judged GROUP BY 1) g USING (upload_id)
LEFT JOIN (SELECT upload_id, count(*) AS kept FROM kept GROUP BY 1) k USING (upload_id)
