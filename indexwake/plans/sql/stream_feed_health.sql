SELECT issued_at::DATE AS issue_day, count(*) AS delivery_count,
       count(DISTINCT correction_id) AS message_count,
       count(DISTINCT correction_id) FILTER (is_cancel) AS cancel_count,
       count(DISTINCT correction_id) FILTER (received_at > issued_at + INTERVAL 1 HOUR)
           AS late_count,
       floor(max(epoch_us(received_at) - epoch_us(issued_at)) / 1000000)::BIGINT
           AS max_delay_seconds
FROM bar_corrections GROUP BY 1
