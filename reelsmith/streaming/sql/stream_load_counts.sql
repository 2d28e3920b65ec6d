SELECT captured_at::DATE AS capture_day, count(*) - count(reason) AS successful, count(reason) AS errors,
       count(*) FILTER (delivered_at > captured_at + INTERVAL 24 HOUR) AS late_rows
FROM movie_feed
LEFT JOIN {{rejected_rows}} USING (src_seq)
GROUP BY capture_day
