"""Independent SQL statements of what the course jobs compute.

Each constant is a DuckDB query over the raw exports registered as views
under their table names (submissions, course_structure, course_staff,
gradebook).  They are written in a different shape from the Spark plans
(a full learner-by-day grid and self-joins instead of windows and
explodes) so that agreement is evidence, not repetition.  The tests compare
the Spark jobs with them.
"""

# Course parameters the statements are written for: course start 2025-09-01,
# checkpoint 2025-12-01, distinction threshold 60.

CLEAN_CTE = """
WITH clean AS (
    SELECT s.submission_id, s.step_id, s.user_id,
           DATE '1970-01-01' + CAST(floor(s.submission_time / 86400) AS INTEGER) AS day,
           s.status,
           CASE WHEN isnan(s.score) THEN NULL ELSE s.score END * c.step_cost AS score,
           c.step_cost,
           s.submission_time
    FROM submissions s
    JOIN course_structure c ON c.step_id = s.step_id
    WHERE DATE '1970-01-01' + CAST(floor(s.submission_time / 86400) AS INTEGER) >= DATE '2025-09-01'
      AND (s.user_id IS NULL OR s.user_id NOT IN (SELECT user_id FROM course_staff))
),
calendar AS (
    SELECT day, CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS day_number
    FROM (SELECT DISTINCT day FROM clean)
),
daily AS (
    SELECT user_id, day,
           CAST(count(submission_id) AS BIGINT) AS n_submits,
           CAST(count(DISTINCT step_id) AS BIGINT) AS n_tasks,
           CAST(count(DISTINCT CASE WHEN status = 'correct' AND score = step_cost THEN step_id END) AS BIGINT)
               AS n_solved_tasks
    FROM clean WHERE user_id IS NOT NULL
    GROUP BY user_id, day
),
first_days AS (
    SELECT user_id, min(day) AS first_day FROM clean WHERE user_id IS NOT NULL GROUP BY user_id
),
panel AS (
    SELECT f.user_id, k.day, k.day_number,
           coalesce(d.n_submits, 0) AS n_submits,
           coalesce(d.n_tasks, 0) AS n_tasks,
           coalesce(d.n_solved_tasks, 0) AS n_solved_tasks
    FROM first_days f
    CROSS JOIN calendar k
    LEFT JOIN daily d ON d.user_id = f.user_id AND d.day = k.day
    WHERE k.day >= f.first_day
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY day) AS rn FROM panel
)
"""

CLEAN_SUBMISSIONS_SQL = CLEAN_CTE + """
SELECT submission_id, step_id, user_id, day, status, score, step_cost FROM clean
"""

DAILY_ACTIVITY_SQL = CLEAN_CTE + "SELECT * FROM daily"

FIRST_ACTIVE_DAY_SQL = CLEAN_CTE + "SELECT * FROM first_days"

OBSERVED_CALENDAR_SQL = CLEAN_CTE + "SELECT day, day_number FROM calendar"

ACTIVE_LEARNERS_SQL = CLEAN_CTE + """
SELECT user_id, CAST(count(*) AS BIGINT) AS submissions, CAST(count(DISTINCT day) AS BIGINT) AS active_days
FROM clean WHERE user_id IS NOT NULL GROUP BY user_id
"""

ACTIVITY_PANEL_SQL = CLEAN_CTE + """
SELECT user_id, day, n_submits, n_tasks, n_solved_tasks FROM panel
"""

SOLVED_TASK_DAYS_SQL = CLEAN_CTE + """
SELECT DISTINCT user_id, day, step_id FROM clean
WHERE user_id IS NOT NULL AND status = 'correct' AND score = step_cost
"""

# Trailing and leading sums by self-join on the per-learner row number.
WINDOW_SUMS_SQL = CLEAN_CTE + """
SELECT p.user_id, p.day, p.n_submits, p.n_tasks, p.n_solved_tasks,
       CAST(sum(q.n_solved_tasks) FILTER (WHERE q.rn <= p.rn) AS BIGINT) AS solved_total,
       CAST(sum(q.n_submits) FILTER (WHERE q.rn BETWEEN p.rn - 13 AND p.rn) AS BIGINT) AS sum_submits_14d,
       CAST(sum(q.n_solved_tasks) FILTER (WHERE q.rn BETWEEN p.rn - 13 AND p.rn) AS BIGINT) AS sum_solved_14d,
       CAST(sum(q.n_tasks) FILTER (WHERE q.rn BETWEEN p.rn - 13 AND p.rn) AS BIGINT) AS sum_tasks_14d,
       CAST(sum(q.n_submits) FILTER (WHERE q.rn BETWEEN p.rn + 1 AND p.rn + 14) AS BIGINT)
           AS sum_submits_future14d,
       max(q.day) FILTER (WHERE q.rn <= p.rn AND q.n_submits > 0) AS last_active_day
FROM numbered p JOIN numbered q ON q.user_id = p.user_id
GROUP BY p.user_id, p.day, p.n_submits, p.n_tasks, p.n_solved_tasks
"""

_FEATURES_FROM_SUMS = """
SELECT user_id, day, solved_total,
       CAST(day - last_active_day AS INTEGER) AS days_offline,
       round_even(coalesce(CAST(sum_solved_14d AS DOUBLE) / nullif(sum_tasks_14d, 0), 0.0) * 100, 0) / 100
           AS success_rate_14d,
       round_even(CAST(sum_submits_14d AS DOUBLE) / 14 * 100, 0) / 100 AS avg_submits_14d,
       CAST(CASE WHEN sum_submits_future14d = 0 THEN 1 ELSE 0 END AS INTEGER) AS target_14d
FROM sums
"""

BUILD_CHURN_FEATURES_SQL = (
    CLEAN_CTE.rstrip() + ",\nsums AS (" + WINDOW_SUMS_SQL[len(CLEAN_CTE):] + ")\n" + _FEATURES_FROM_SUMS)

TRAIN_ROWS_SQL = ("SELECT * FROM (" + BUILD_CHURN_FEATURES_SQL + ") WHERE day < DATE '2025-12-01'")

CHECKPOINT_ROWS_SQL = ("SELECT * FROM (" + BUILD_CHURN_FEATURES_SQL + ") WHERE day = DATE '2025-12-01'")

CHURN_FEATURES_CUSTOM_WINDOW_SQL = CLEAN_CTE + """,
sums AS (
    SELECT p.user_id, p.day,
           sum(q.n_solved_tasks) FILTER (WHERE q.rn <= p.rn) AS solved_total,
           sum(q.n_submits) FILTER (WHERE q.rn BETWEEN p.rn - 6 AND p.rn) AS s,
           sum(q.n_solved_tasks) FILTER (WHERE q.rn BETWEEN p.rn - 6 AND p.rn) AS v,
           sum(q.n_tasks) FILTER (WHERE q.rn BETWEEN p.rn - 6 AND p.rn) AS k,
           sum(q.n_submits) FILTER (WHERE q.rn BETWEEN p.rn + 1 AND p.rn + 28) AS fut,
           max(q.day) FILTER (WHERE q.rn <= p.rn AND q.n_submits > 0) AS last_active_day
    FROM numbered p JOIN numbered q ON q.user_id = p.user_id
    GROUP BY p.user_id, p.day
)
SELECT user_id, day, CAST(solved_total AS BIGINT) AS solved_total,
       CAST(day - last_active_day AS INTEGER) AS days_offline,
       round_even(coalesce(CAST(v AS DOUBLE) / nullif(k, 0), 0.0) * 100, 0) / 100 AS success_rate_7d,
       round_even(CAST(s AS DOUBLE) / 7 * 100, 0) / 100 AS avg_submits_7d,
       CAST(CASE WHEN fut = 0 THEN 1 ELSE 0 END AS INTEGER) AS target_28d
FROM sums
"""

CHURN_FEATURES_CALENDAR_WINDOW_SQL = CLEAN_CTE + """,
sums AS (
    SELECT p.user_id, p.day,
           sum(q.n_solved_tasks) FILTER (WHERE q.day <= p.day) AS solved_total,
           sum(q.n_submits) FILTER (WHERE q.day BETWEEN p.day - 13 AND p.day) AS s,
           sum(q.n_solved_tasks) FILTER (WHERE q.day BETWEEN p.day - 13 AND p.day) AS v,
           sum(q.n_tasks) FILTER (WHERE q.day BETWEEN p.day - 13 AND p.day) AS k,
           sum(q.n_submits) FILTER (WHERE q.day BETWEEN p.day + 1 AND p.day + 14) AS fut,
           count(*) FILTER (WHERE q.day BETWEEN p.day + 1 AND p.day + 14) AS fut_rows,
           max(q.day) FILTER (WHERE q.day <= p.day AND q.n_submits > 0) AS last_active_day
    FROM numbered p JOIN numbered q ON q.user_id = p.user_id
    GROUP BY p.user_id, p.day
)
SELECT user_id, day, CAST(solved_total AS BIGINT) AS solved_total,
       CAST(day - last_active_day AS INTEGER) AS days_offline,
       round_even(coalesce(CAST(v AS DOUBLE) / nullif(k, 0), 0.0) * 100, 0) / 100 AS success_rate_14d,
       round_even(CAST(s AS DOUBLE) / 14 * 100, 0) / 100 AS avg_submits_14d,
       CAST(CASE WHEN fut_rows > 0 AND fut = 0 THEN 1 ELSE 0 END AS INTEGER) AS target_14d
FROM sums
"""

# ---- dashboards over kept rows ------------------------------------------------
# A kept row is a submission row with a user, a listed step, a UTC day on or
# after the course start and a non-staff user; it solves when its status is
# exactly 'correct' and score * cost = cost for some listing of its step.

KEPT_CTE = """
WITH kept AS (
    SELECT s.submission_id, s.step_id, s.user_id, s.submission_time,
           DATE '1970-01-01' + CAST(floor(s.submission_time / 86400) AS INTEGER) AS day,
           coalesce(s.status = 'correct' AND EXISTS (
               SELECT 1 FROM course_structure c
               WHERE c.step_id = s.step_id AND NOT isnan(s.score) AND s.score * c.step_cost = c.step_cost), false)
               AS solving
    FROM submissions s
    WHERE s.user_id IS NOT NULL
      AND s.step_id IN (SELECT step_id FROM course_structure)
      AND DATE '1970-01-01' + CAST(floor(s.submission_time / 86400) AS INTEGER) >= DATE '2025-09-01'
      AND s.user_id NOT IN (SELECT user_id FROM course_staff)
),
all_days AS (
    SELECT DISTINCT DATE '1970-01-01' + CAST(floor(s.submission_time / 86400) AS INTEGER) AS day
    FROM submissions s JOIN course_structure c ON c.step_id = s.step_id
    WHERE DATE '1970-01-01' + CAST(floor(s.submission_time / 86400) AS INTEGER) >= DATE '2025-09-01'
      AND (s.user_id IS NULL OR s.user_id NOT IN (SELECT user_id FROM course_staff))
),
firsts AS (SELECT user_id, min(day) AS first_day FROM kept GROUP BY user_id)
"""

DAILY_ACTIVE_LEARNERS_SQL = KEPT_CTE + """
SELECT a.day,
       CAST(count(DISTINCT k.user_id) AS BIGINT) AS learners,
       CAST(count(k.user_id) AS BIGINT) AS submissions,
       CAST(count(DISTINCT CASE WHEN k.solving THEN k.user_id END) AS BIGINT) AS solvers
FROM all_days a LEFT JOIN kept k ON k.day = a.day
GROUP BY a.day
"""

WEEKLY_ACTIVE_LEARNERS_SQL = KEPT_CTE + """,
weeks AS (
    SELECT date_trunc('week', day)::DATE AS week_start, count(DISTINCT user_id) AS learners, count(*) AS submissions
    FROM kept GROUP BY 1
),
starts AS (SELECT date_trunc('week', first_day)::DATE AS week_start, count(*) AS new_learners FROM firsts GROUP BY 1)
SELECT w.week_start, CAST(w.learners AS BIGINT) AS learners, CAST(coalesce(s.new_learners, 0) AS BIGINT) AS new_learners,
       CAST(w.submissions AS BIGINT) AS submissions
FROM weeks w LEFT JOIN starts s USING (week_start)
"""

COHORT_RETENTION_SQL = KEPT_CTE + """,
cohorts AS (SELECT user_id, date_trunc('week', first_day)::DATE AS cohort_week FROM firsts),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT c.cohort_week,
       CAST((date_trunc('week', k.day)::DATE - c.cohort_week) / 7 AS INTEGER) AS week_offset,
       CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(count(DISTINCT k.user_id) AS BIGINT) AS active,
       count(DISTINCT k.user_id) / s.cohort_size AS retention
FROM kept k JOIN cohorts c USING (user_id) JOIN sizes s USING (cohort_week)
GROUP BY c.cohort_week, week_offset, s.cohort_size
"""

STEP_DIFFICULTY_SQL = KEPT_CTE + """
SELECT step_id, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(DISTINCT user_id) AS BIGINT) AS learners,
       CAST(count(DISTINCT CASE WHEN solving THEN user_id END) AS BIGINT) AS solvers,
       count(DISTINCT CASE WHEN solving THEN user_id END) / count(DISTINCT user_id) AS solve_rate,
       count(*) / count(DISTINCT user_id) AS mean_attempts
FROM kept GROUP BY step_id
"""

STEP_FUNNEL_SQL = KEPT_CTE + """,
listing AS (
    SELECT step_id, step_type, module_position, lesson_position, step_position,
           row_number() OVER (PARTITION BY step_id ORDER BY module_position, lesson_position, step_position,
                              step_type) AS r
    FROM course_structure WHERE step_type NOT IN ('text', 'video')
),
steps AS (SELECT * FROM listing WHERE r = 1)
SELECT CAST(row_number() OVER (ORDER BY module_position, lesson_position, step_position, step_id) AS INTEGER)
           AS position,
       s.step_id, s.step_type,
       CAST((SELECT count(DISTINCT user_id) FROM kept k WHERE k.step_id = s.step_id) AS BIGINT) AS reached,
       CAST((SELECT count(DISTINCT user_id) FROM kept k WHERE k.step_id = s.step_id AND k.solving) AS BIGINT)
           AS solved
FROM steps s
"""

LAST_STEP_DISTRIBUTION_SQL = KEPT_CTE + """,
ranked AS (
    SELECT user_id, step_id,
           row_number() OVER (PARTITION BY user_id ORDER BY submission_time DESC, submission_id DESC) AS r
    FROM kept
)
SELECT step_id, CAST(count(*) AS BIGINT) AS learners FROM ranked WHERE r = 1 GROUP BY step_id
"""

FIRST_SOLVE_PER_STEP_SQL = KEPT_CTE + """,
firsts_solved AS (
    SELECT user_id, step_id, min(submission_time) FILTER (WHERE solving) AS first_solved_at,
           min(submission_time) AS first_try
    FROM kept GROUP BY user_id, step_id
)
SELECT f.user_id, f.step_id, f.first_solved_at,
       CAST((SELECT count(*) FROM kept k WHERE k.user_id = f.user_id AND k.step_id = f.step_id
             AND k.submission_time <= f.first_solved_at) AS BIGINT) AS attempts_to_solve,
       f.first_solved_at - f.first_try AS seconds_to_solve
FROM firsts_solved f WHERE f.first_solved_at IS NOT NULL
"""

STUCK_LEARNERS_SQL = KEPT_CTE + """
SELECT user_id, step_id, CAST(count(*) AS BIGINT) AS attempts, max(submission_time) AS last_attempt_at
FROM kept GROUP BY user_id, step_id
HAVING count(*) >= 5 AND NOT bool_or(solving)
"""

HOURLY_ACTIVITY_PROFILE_SQL = KEPT_CTE + """
SELECT CAST(isodow(to_timestamp(submission_time) AT TIME ZONE 'UTC') AS INTEGER) AS weekday,
       CAST(hour(to_timestamp(submission_time) AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS submissions, CAST(count(DISTINCT user_id) AS BIGINT) AS learners
FROM kept GROUP BY 1, 2
"""

TOP_ATTEMPTED_STEPS_SQL = KEPT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, step_id) AS INTEGER) AS rank,
       step_id, CAST(count(*) AS BIGINT) AS attempts
FROM kept GROUP BY step_id
ORDER BY rank LIMIT 20
"""

GRADEBOOK_COVERAGE_SQL = KEPT_CTE + """,
enrolled AS (SELECT DISTINCT user_id FROM gradebook WHERE user_id NOT IN (SELECT user_id FROM course_staff)),
counts AS (SELECT user_id, count(*) AS n FROM kept GROUP BY user_id)
SELECT coalesce(e.user_id, c.user_id) AS user_id, e.user_id IS NOT NULL AS in_gradebook,
       c.user_id IS NOT NULL AS has_attempts, CAST(coalesce(c.n, 0) AS BIGINT) AS kept_rows
FROM enrolled e FULL OUTER JOIN counts c ON c.user_id = e.user_id
"""

# Sessions: a distinct attempt time starts one when the previous distinct
# time of its learner is more than 1800 seconds earlier.
STUDY_SESSIONS_SQL = KEPT_CTE + """,
times AS (SELECT user_id, submission_time, count(*) AS n FROM kept GROUP BY user_id, submission_time),
flagged AS (
    SELECT user_id, submission_time, n,
           CASE WHEN lag(submission_time) OVER (PARTITION BY user_id ORDER BY submission_time) IS NULL
                  OR submission_time - lag(submission_time) OVER (PARTITION BY user_id ORDER BY submission_time)
                     > 1800 THEN 1 ELSE 0 END AS starts
    FROM times
),
numbered AS (
    SELECT user_id, submission_time, n,
           sum(starts) OVER (PARTITION BY user_id ORDER BY submission_time
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM flagged
)
SELECT user_id, min(submission_time) AS session_start, max(submission_time) AS session_end,
       CAST(sum(n) AS BIGINT) AS attempts
FROM numbered GROUP BY user_id, session
"""

MODULE_PROGRESS_SQL = KEPT_CTE + """,
graded AS (SELECT DISTINCT module_position, step_id FROM course_structure WHERE step_cost > 0),
touched AS (
    SELECT DISTINCT k.user_id, c.module_position FROM kept k JOIN course_structure c ON c.step_id = k.step_id
),
solved AS (SELECT DISTINCT user_id, step_id FROM kept WHERE solving)
SELECT t.user_id, t.module_position,
       CAST((SELECT count(*) FROM graded g WHERE g.module_position = t.module_position) AS BIGINT) AS graded_steps,
       CAST((SELECT count(*) FROM graded g JOIN solved s ON s.step_id = g.step_id
             WHERE g.module_position = t.module_position AND s.user_id = t.user_id) AS BIGINT) AS solved_steps,
       (SELECT count(*) FROM graded g JOIN solved s ON s.step_id = g.step_id
        WHERE g.module_position = t.module_position AND s.user_id = t.user_id)
       / nullif((SELECT count(*) FROM graded g WHERE g.module_position = t.module_position), 0) AS share
FROM touched t
"""

LESSON_COMPLETION_SQL = KEPT_CTE + """,
graded AS (SELECT DISTINCT lesson_id, step_id FROM course_structure WHERE step_cost > 0),
lessons AS (SELECT lesson_id, count(*) AS n_graded FROM graded GROUP BY lesson_id),
started AS (
    SELECT DISTINCT c.lesson_id, k.user_id FROM kept k JOIN course_structure c ON c.step_id = k.step_id
),
solved AS (SELECT DISTINCT user_id, step_id FROM kept WHERE solving),
done AS (
    SELECT s.lesson_id, s.user_id FROM started s JOIN lessons l USING (lesson_id)
    WHERE (SELECT count(*) FROM graded g JOIN solved v ON v.step_id = g.step_id
           WHERE g.lesson_id = s.lesson_id AND v.user_id = s.user_id) = l.n_graded
)
SELECT l.lesson_id,
       CAST((SELECT count(*) FROM started s WHERE s.lesson_id = l.lesson_id) AS BIGINT) AS started,
       CAST((SELECT count(*) FROM done d WHERE d.lesson_id = l.lesson_id) AS BIGINT) AS completed,
       (SELECT count(*) FROM done d WHERE d.lesson_id = l.lesson_id)
       / nullif((SELECT count(*) FROM started s WHERE s.lesson_id = l.lesson_id), 0) AS completion_rate
FROM lessons l
"""

# ---- learner profiles over the cleaned rows and the panel -------------------

LEARNER_SUMMARY_SQL = CLEAN_CTE + """
SELECT f.user_id, f.first_day, max(d.day) AS last_active_day, CAST(count(d.day) AS BIGINT) AS active_days,
       CAST(sum(d.n_submits) AS BIGINT) AS submissions, CAST(sum(d.n_solved_tasks) AS BIGINT) AS solved_total,
       CAST((SELECT max(day) FROM calendar) - max(d.day) AS INTEGER) AS days_offline_now
FROM first_days f JOIN daily d USING (user_id)
GROUP BY f.user_id, f.first_day
"""

RETENTION_CURVE_SQL = CLEAN_CTE + """,
summary AS (
    SELECT f.user_id, f.first_day, max(d.day) AS last_active_day
    FROM first_days f JOIN daily d USING (user_id) GROUP BY f.user_id, f.first_day
),
offsets AS (SELECT range AS k FROM range(0, 400))
SELECT CAST(o.k AS INTEGER) AS day_offset,
       CAST(count(*) AS BIGINT) AS at_risk,
       CAST(count(*) FILTER (WHERE s.last_active_day >= s.first_day + CAST(o.k AS INTEGER)) AS BIGINT)
           AS still_active,
       count(*) FILTER (WHERE s.last_active_day >= s.first_day + CAST(o.k AS INTEGER)) / count(*) AS share
FROM offsets o JOIN summary s ON s.first_day + CAST(o.k AS INTEGER) <= (SELECT max(day) FROM calendar)
GROUP BY o.k
"""

ACTIVITY_STREAKS_SQL = CLEAN_CTE + """,
marked AS (
    SELECT user_id, rn, n_submits > 0 AS active,
           rn - row_number() OVER (PARTITION BY user_id, n_submits > 0 ORDER BY rn) AS island
    FROM numbered
),
runs AS (SELECT user_id, island, count(*) AS len, max(rn) AS end_rn FROM marked WHERE active
         GROUP BY user_id, island),
lasts AS (SELECT user_id, max(rn) AS last_rn FROM numbered GROUP BY user_id)
SELECT l.user_id,
       CAST(coalesce((SELECT max(len) FROM runs r WHERE r.user_id = l.user_id), 0) AS INTEGER) AS longest_streak,
       CAST(coalesce((SELECT len FROM runs r WHERE r.user_id = l.user_id AND r.end_rn = l.last_rn), 0) AS INTEGER)
           AS current_streak
FROM lasts l
"""

GRADEBOOK_RECONCILIATION_SQL = CLEAN_CTE + """,
best AS (
    SELECT user_id, step_id, max(score) AS best FROM clean
    WHERE status = 'correct' AND score IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id, step_id
),
earned AS (SELECT user_id, sum(best) AS earned FROM best GROUP BY user_id)
SELECT g.user_id, CASE WHEN isnan(g.total) THEN NULL ELSE g.total END AS total,
       coalesce(e.earned, 0.0) AS earned,
       CASE WHEN isnan(g.total) THEN NULL ELSE g.total END - coalesce(e.earned, 0.0) AS difference
FROM gradebook g LEFT JOIN earned e USING (user_id)
WHERE g.user_id NOT IN (SELECT user_id FROM course_staff)
"""

CERTIFICATE_CANDIDATES_SQL = """
SELECT user_id, last_name, first_name, round_even(total * 100, 0) / 100 AS total
FROM gradebook
WHERE user_id NOT IN (SELECT user_id FROM course_staff)
  AND NOT isnan(total) AND round_even(total * 100, 0) / 100 >= 60
"""

CHURN_RATE_BY_DAY_SQL = ("SELECT day, CAST(count(*) AS BIGINT) AS learners, CAST(sum(target_14d) AS BIGINT) AS churned,"
                         " sum(target_14d) / count(*) AS churn_rate FROM (" + BUILD_CHURN_FEATURES_SQL
                         + ") GROUP BY day")

FEATURE_DAILY_PROFILE_SQL = ("SELECT day, CAST(count(*) AS BIGINT) AS rows, avg(days_offline) AS mean_days_offline,"
                             " avg(solved_total) AS mean_solved_total, avg(success_rate_14d) AS mean_success_rate_14d,"
                             " avg(avg_submits_14d) AS mean_avg_submits_14d FROM (" + BUILD_CHURN_FEATURES_SQL
                             + ") GROUP BY day")

# ---- stand-in scores on the checkpoint day ---------------------------------

_STAND_IN = ("WITH scored AS (SELECT user_id, CAST(days_offline AS DOUBLE) / (days_offline + 1) AS score,"
             " target_14d AS label FROM (" + BUILD_CHURN_FEATURES_SQL + ") WHERE day = DATE '2025-12-01')\n")

# Pair counting: each (positive, negative) pair scores 1 when ordered, 0.5 when tied.
ROC_AUC_SQL = _STAND_IN + """
SELECT (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END)
        FROM scored p, scored n WHERE p.label = 1 AND n.label = 0)
       / nullif((SELECT count(*) FROM scored WHERE label = 1) * (SELECT count(*) FROM scored WHERE label = 0), 0)
           AS roc_auc,
       CAST((SELECT count(*) FROM scored WHERE label = 1) AS BIGINT) AS n_pos,
       CAST((SELECT count(*) FROM scored WHERE label = 0) AS BIGINT) AS n_neg
"""

CONFUSION_COUNTS_SQL = _STAND_IN + """
SELECT CAST(count(*) FILTER (WHERE score > 0.5 AND label = 1) AS BIGINT) AS true_positive,
       CAST(count(*) FILTER (WHERE score <= 0.5 AND label = 0) AS BIGINT) AS true_negative,
       CAST(count(*) FILTER (WHERE score > 0.5 AND label = 0) AS BIGINT) AS false_positive,
       CAST(count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS BIGINT) AS false_negative
FROM scored
"""

ROC_CURVE_SQL = _STAND_IN + """
SELECT t.score AS threshold,
       (SELECT count(*) FROM scored s WHERE s.label = 1 AND s.score >= t.score)
           / nullif((SELECT count(*) FROM scored WHERE label = 1), 0) AS tpr,
       (SELECT count(*) FROM scored s WHERE s.label = 0 AND s.score >= t.score)
           / nullif((SELECT count(*) FROM scored WHERE label = 0), 0) AS fpr
FROM (SELECT DISTINCT score FROM scored) t
"""

RISK_REPORT_SQL = _STAND_IN + """,
report AS (
    SELECT g.user_id, round_even(g.total * 100, 0) / 100 AS total, coalesce(s.score, 0.0) AS pred_proba
    FROM gradebook g LEFT JOIN scored s USING (user_id)
    WHERE g.user_id NOT IN (SELECT user_id FROM course_staff)
      AND NOT isnan(g.total) AND round_even(g.total * 100, 0) / 100 < 60
)
SELECT CAST(user_id AS VARCHAR) AS user_id, total, pred_proba,
       CAST(row_number() OVER (ORDER BY total DESC, pred_proba DESC, user_id) AS INTEGER) AS rank
FROM report
"""

# ---- the raw export ---------------------------------------------------------

INGEST_SUBMISSIONS_SQL = """
SELECT submission_id, step_id, user_id, submission_time, CAST(status AS VARCHAR) AS status,
       CASE WHEN isnan(score) THEN NULL ELSE score END AS score, exported_at
FROM submissions
"""

INGEST_COURSE_STRUCTURE_SQL = """
SELECT step_id, module_position, lesson_id, lesson_position, step_position, step_type,
       CASE WHEN isnan(step_cost) THEN NULL ELSE step_cost END AS step_cost
FROM course_structure
"""

INGEST_GRADEBOOK_SQL = """
SELECT user_id, last_name, first_name, CASE WHEN isnan(total) THEN NULL ELSE total END AS total FROM gradebook
"""

LATEST_SUBMISSIONS_SQL = """
SELECT submission_id, step_id, user_id, attempt_time, submission_time, CAST(status AS VARCHAR) AS status,
       CASE WHEN isnan(score) THEN NULL ELSE score END AS score, CAST(reply AS VARCHAR) AS reply, exported_at
FROM (SELECT *, row_number() OVER (PARTITION BY submission_id ORDER BY exported_at DESC) AS r FROM submissions)
WHERE r = 1
"""

PENDING_EVALUATIONS_SQL = """
SELECT submission_id, user_id, step_id, submission_time, exported_at
FROM (SELECT *, row_number() OVER (PARTITION BY submission_id ORDER BY exported_at DESC) AS r FROM submissions)
WHERE r = 1 AND status = 'evaluation'
"""

DUPLICATE_SUBMISSION_AUDIT_SQL = """
WITH firsts AS (
    SELECT submission_id, status, score,
           row_number() OVER (PARTITION BY submission_id ORDER BY exported_at) AS r FROM submissions
),
lasts AS (
    SELECT submission_id, status, score,
           row_number() OVER (PARTITION BY submission_id ORDER BY exported_at DESC) AS r FROM submissions
)
SELECT s.submission_id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT s.exported_at) AS BIGINT) AS versions,
       min(s.exported_at) AS first_exported_at, max(s.exported_at) AS last_exported_at,
       bool_or(f.status IS DISTINCT FROM l.status OR
               (CASE WHEN isnan(f.score) THEN NULL ELSE f.score END)
               IS DISTINCT FROM (CASE WHEN isnan(l.score) THEN NULL ELSE l.score END)) AS verdict_changed
FROM submissions s
JOIN firsts f ON f.submission_id = s.submission_id AND f.r = 1
JOIN lasts l ON l.submission_id = s.submission_id AND l.r = 1
GROUP BY s.submission_id HAVING count(*) > 1
"""

UNKNOWN_STEP_ATTEMPTS_SQL = """
SELECT step_id, CAST(count(*) AS BIGINT) AS attempts, CAST(count(DISTINCT user_id) AS BIGINT) AS learners,
       min(submission_time) AS first_submission_time, max(submission_time) AS last_submission_time
FROM submissions
WHERE step_id IS NOT NULL AND step_id NOT IN (SELECT step_id FROM course_structure)
GROUP BY step_id
"""

STATUS_PROFILE_SQL = """
SELECT CAST(status AS VARCHAR) AS status, CAST(count(*) AS BIGINT) AS rows,
       coalesce(CAST(status AS VARCHAR) = 'correct', false) AS counts_as_correct
FROM submissions GROUP BY status
"""

LATE_ARRIVAL_PROFILE_SQL = """
SELECT CAST(floor((epoch_us(exported_at) / 1e6 - submission_time) / 86400) AS BIGINT) AS delay_days,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT user_id) AS BIGINT) AS learners
FROM submissions GROUP BY 1
"""

STAFF_TEST_ACTIVITY_SQL = """
SELECT c.user_id, c.role, CAST(count(s.user_id) AS BIGINT) AS attempts,
       CAST(count(s.user_id) FILTER (WHERE DATE '1970-01-01' + CAST(floor(s.submission_time / 86400) AS INTEGER)
                                            < DATE '2025-09-01') AS BIGINT) AS before_start,
       min(s.submission_time) AS first_submission_time, max(s.submission_time) AS last_submission_time
FROM course_staff c LEFT JOIN submissions s ON s.user_id = c.user_id
GROUP BY c.user_id, c.role
"""

SUBMISSION_DROP_AUDIT_SQL = """
SELECT submission_id, user_id, DATE '1970-01-01' + CAST(floor(submission_time / 86400) AS INTEGER) AS day,
       CASE WHEN step_id IS NULL OR step_id NOT IN (SELECT step_id FROM course_structure) THEN 'unknown_step'
            WHEN DATE '1970-01-01' + CAST(floor(submission_time / 86400) AS INTEGER) < DATE '2025-09-01'
                THEN 'before_course_start'
            WHEN user_id IN (SELECT user_id FROM course_staff) THEN 'staff'
            ELSE 'no_user' END AS reason
FROM submissions
WHERE step_id IS NULL OR step_id NOT IN (SELECT step_id FROM course_structure)
   OR DATE '1970-01-01' + CAST(floor(submission_time / 86400) AS INTEGER) < DATE '2025-09-01'
   OR user_id IN (SELECT user_id FROM course_staff) OR user_id IS NULL
"""

LEARNER_LAST_SEEN_SQL = """
SELECT user_id, min(submission_time) AS first_submission_time, max(submission_time) AS last_submission_time,
       CAST(count(*) AS BIGINT) AS submissions
FROM submissions WHERE user_id IS NOT NULL GROUP BY user_id
"""

# Attempts of each learner in a lesson over the 14 observed days up to the last
# one there, and whether none follows in any lesson within the next 14.
CHURN_FEATURES_FOR_LESSON_WINDOWS_SQL = CLEAN_CTE + """
, per_lesson AS (
    SELECT s.user_id, c.lesson_id, k.day, k.day_number,
           count(s.submission_id) AS attempts, count(DISTINCT s.step_id) AS tasks,
           count(DISTINCT CASE WHEN s.status = 'correct' AND s.score * c.step_cost = c.step_cost AND NOT isnan(s.score)
                               THEN s.step_id END) AS solved
    FROM submissions s
    JOIN course_structure c ON c.step_id = s.step_id
    JOIN calendar k ON k.day = DATE '1970-01-01' + CAST(floor(s.submission_time / 86400) AS INTEGER)
    WHERE s.user_id IS NOT NULL AND s.user_id NOT IN (SELECT user_id FROM course_staff)
    GROUP BY ALL
),
boundary AS (
    SELECT user_id, lesson_id, max(day) AS boundary_day, max(day_number) AS number FROM per_lesson GROUP BY ALL
)
SELECT b.user_id, b.lesson_id, b.boundary_day,
       CAST(sum(p.attempts) AS BIGINT) AS attempts_14d, CAST(sum(p.tasks) AS BIGINT) AS tasks_14d,
       CAST(sum(p.solved) AS BIGINT) AS solved_14d,
       CAST(b.number < (SELECT max(day_number) FROM calendar) AND NOT EXISTS (
           SELECT 1 FROM daily d JOIN calendar k ON k.day = d.day
           WHERE d.user_id = b.user_id AND k.day_number > b.number AND k.day_number <= b.number + 14) AS INTEGER) AS target_14d
FROM boundary b
JOIN per_lesson p ON p.user_id = b.user_id AND p.lesson_id = b.lesson_id AND p.day_number > b.number - 14
GROUP BY b.user_id, b.lesson_id, b.boundary_day, b.number
"""

COMMON_WRONG_ANSWERS_SQL = """
WITH latest AS (
    SELECT * FROM submissions QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY exported_at DESC) = 1
),
given AS (
    SELECT DISTINCT step_id, user_id, reply FROM latest
    WHERE status = 'wrong' AND reply IS NOT NULL AND user_id IS NOT NULL
      AND user_id NOT IN (SELECT user_id FROM course_staff) AND step_id IN (SELECT step_id FROM course_structure)
      AND submission_time >= 1756684800
),
counted AS (
    SELECT step_id, reply, count(*) AS learners,
           row_number() OVER (PARTITION BY step_id ORDER BY count(*) DESC, encode(reply)) AS rank
    FROM given GROUP BY step_id, reply HAVING count(*) > 1
)
SELECT step_id, CAST(rank AS INTEGER) AS rank, reply, learners,
       learners / (SELECT count(DISTINCT user_id) FROM given g WHERE g.step_id = counted.step_id) AS share
FROM counted WHERE rank <= 5
"""

RUN_LOG_SUMMARY_SQL = """
WITH runs AS (
    SELECT model_name, checkpoint, unnest(['roc_auc', 'true_positive', 'true_negative', 'false_positive', 'false_negative']) AS metric,
           unnest([roc_auc, true_positive, true_negative, false_positive, false_negative]::DOUBLE[]) AS value
    FROM run_log
),
known AS (SELECT model_name, checkpoint, metric, CASE WHEN NOT isnan(value) THEN value END AS value FROM runs)
SELECT model_name, checkpoint, metric, count(*) AS runs, count(value) AS measured, min(value) AS min_value,
       median(value) AS median_value, max(value) AS max_value, avg(value) AS mean_value, stddev_samp(value) AS stddev_value
FROM known GROUP BY ALL
"""
