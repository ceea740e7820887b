WITH $study
SELECT index_code, date_trunc('quarter', ann_date)::DATE AS quarter_start, classification, $measures
FROM results JOIN (SELECT event_id, index_code FROM events) USING (event_id)
GROUP BY 1, 2, 3
