-- Three-row moving average of daily active users.
SELECT event_date, daily_active_users,
  CAST(ROUND(CAST(CAST(AVG(daily_active_users) OVER (ORDER BY event_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
    AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS rolling_avg_daily_active_users
FROM {{dau}} AS d
