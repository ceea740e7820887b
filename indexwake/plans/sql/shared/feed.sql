labelled_feed AS (
    SELECT *,
           CASE WHEN verb = 'addition' THEN 'add'
                WHEN verb IN ('delete', 'deletion', 'drop') THEN 'del' ELSE verb END AS action,
           kind || '_' || action AS classification
    FROM (
        SELECT *, coalesce(lower(trim(event_type, (FROM white_space))), '') AS kind,
               coalesce(lower(trim(action_text, (FROM white_space))), '') AS verb
        FROM action_feed
    )
),
feed_actions AS (
    SELECT DISTINCT action_id, index_code, ann_date, eff_date, action, classification,
           upper(trim(ticker, (FROM white_space))) AS ticker
    FROM labelled_feed
    WHERE ann_date IS NOT NULL AND eff_date IS NOT NULL AND trim(ticker, (FROM white_space)) <> ''
)
