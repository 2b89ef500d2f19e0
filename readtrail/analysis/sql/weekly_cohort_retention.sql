-- uses: active_days
WITH cohorts AS (
    SELECT user_pseudo_id, date_trunc('week', min(date))::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM active_days
    GROUP BY user_pseudo_id
)
SELECT cohort_week, (date - cohort_week) // 7 AS weeks_since, cohort_users,
    count(DISTINCT user_pseudo_id) AS active_users, active_users / cohort_users AS retention
FROM active_days NATURAL JOIN cohorts
GROUP BY cohort_week, weeks_since, cohort_users
