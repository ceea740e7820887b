WITH $study, $sessions
SELECT event_id, action, excess_return, p.date AS post_date,
       (p.close - x.close) / x.close - (n.close - m.close) / m.close AS post_excess_return,
       sign(excess_return) * sign(post_excess_return) < 0 AS reversed
FROM results
JOIN sessions x ON x.symbol = ticker AND x.date = exit_date
LEFT JOIN sessions p ON p.symbol = ticker AND p.number = x.number + 10
LEFT JOIN (FROM sessions WHERE symbol = 'QQQ') m ON m.date = x.date
LEFT JOIN (FROM sessions WHERE symbol = 'QQQ') n ON n.date = p.date
