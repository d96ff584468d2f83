-- Per day of arrival and event date, the count of active users after and before it.
SELECT run_date, event_date, active_users, previous_users
FROM (SELECT *, CAST(sum(added) OVER w AS BIGINT) AS active_users,
    CASE WHEN row_number() OVER w > 1 THEN CAST(sum(added) OVER w - added AS BIGINT) END AS previous_users,
    row_number() OVER w AS nth
  FROM (SELECT event_date, run_date, count(user_id) AS added
    FROM (SELECT event_date, user_id, min(CAST(received_at AS DATE)) AS run_date FROM activity_events
          WHERE user_id IS NOT NULL GROUP BY ALL
          UNION ALL
          SELECT event_date, NULL, min(CAST(received_at AS DATE)) FROM activity_events GROUP BY event_date)
    GROUP BY event_date, run_date)
  WINDOW w AS (PARTITION BY event_date ORDER BY run_date))
WHERE nth = 1 OR active_users > previous_users
