"""DuckDB reference queries that the tests use to validate the insights."""

from eventpulse.sources.sql import EVENT_VIEWS

REPO_PROFILES = f"""
WITH {EVENT_VIEWS}
SELECT repo_name, count(*) AS total_events,
    count(DISTINCT nullif(actor_login, 'unknown')) AS actors,
    count(DISTINCT event_date) AS active_days,
    min(event_time) AS first_event_at, max(event_time) AS last_event_at,
    count(*) FILTER (category = 'Code Activity') AS code_events,
    count(*) FILTER (category = 'Discussion') AS discussion_events,
    count(*) FILTER (category = 'Social / Attention') AS social_events,
    total_events - code_events - discussion_events - social_events AS other_events,
    first(minute_start ORDER BY in_minute DESC, minute_start) AS peak_minute,
    max(in_minute) AS peak_events
FROM (SELECT *, count(*) OVER (PARTITION BY repo_name, minute_start) AS in_minute FROM timed)
WHERE repo_name <> 'unknown' GROUP BY repo_name
"""

OWNER_ACTIVITY = f"""
WITH {EVENT_VIEWS}
SELECT split_part(repo_name, '/', 1) AS owner_name, count(*) AS total_events,
    count(DISTINCT repo_name) AS repos, count(DISTINCT nullif(actor_login, 'unknown')) AS actors,
    first(repo_name ORDER BY in_repo DESC, repo_name) AS top_repo,
    max(in_repo) / count(*) AS top_repo_share
FROM (SELECT *, count(*) OVER (PARTITION BY repo_name) AS in_repo FROM timed)
WHERE strpos(repo_name, '/') > 1 GROUP BY ALL
"""

REPO_ACTIVITY_SPIKES = f"""
WITH {EVENT_VIEWS},
hourly AS (
    SELECT repo_name, hour_start, count(*) AS event_count FROM timed
    WHERE repo_name <> 'unknown' GROUP BY ALL),
based AS (
    SELECT *, coalesce(sum(event_count) OVER day_before, 0) AS total,
        coalesce(sum(event_count * event_count) OVER day_before, 0) AS squares
    FROM hourly
    WINDOW day_before AS (PARTITION BY repo_name ORDER BY hour_start
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING))
SELECT repo_name, hour_start, event_count, total / 24 AS baseline_mean,
    (24 * event_count - total) / greatest(24, sqrt(24 * squares - total * total)) AS score
FROM based WHERE event_count >= 10 AND score >= 4
"""

CONTRIBUTOR_CONCENTRATION = f"""
WITH {EVENT_VIEWS},
shares AS (
    SELECT repo_name, actor_login, count(*) AS events,
        sum(count(*)) OVER (PARTITION BY repo_name) AS total,
        sum(count(*)) OVER largest_first AS so_far, row_number() OVER largest_first AS place
    FROM attributed WHERE category = 'Code Activity' GROUP BY repo_name, actor_login
    WINDOW largest_first AS (PARTITION BY repo_name ORDER BY count(*) DESC, actor_login))
SELECT repo_name, sum(events)::BIGINT AS code_events, count(*) AS contributors,
    arg_min(actor_login, place) AS top_actor, max(events) / sum(events) AS top_share,
    min(place) FILTER (2 * so_far >= total) AS half_cover
FROM shares GROUP BY ALL
"""

_DAY_VIEWS = f"""
{EVENT_VIEWS},
named AS (FROM timed WHERE actor_login <> 'unknown'),
active AS (
    SELECT actor_login, event_date, min(event_date) OVER (PARTITION BY actor_login) AS cohort_date
    FROM named GROUP BY actor_login, event_date)
"""

CONTRIBUTOR_PROFILES = f"""
WITH {_DAY_VIEWS},
reach AS (
    SELECT actor_login, count(*) AS total_events,
        count(DISTINCT nullif(repo_name, 'unknown')) AS repos,
        first(repo_name ORDER BY in_repo DESC, repo_name) FILTER (repo_name <> 'unknown')
            AS main_repo,
        count(DISTINCT event_date) AS active_days
    FROM (SELECT *, count(*) OVER (PARTITION BY actor_login, repo_name) AS in_repo FROM named)
    GROUP BY ALL),
streaks AS (
    SELECT actor_login, count(*) AS longest_streak, min(event_date) AS streak_start
    FROM (
        SELECT *, event_date
            - row_number() OVER (PARTITION BY actor_login ORDER BY event_date)::INT AS streak
        FROM active)
    GROUP BY actor_login, streak)
FROM reach JOIN streaks USING (actor_login)
QUALIFY row_number() OVER (PARTITION BY actor_login ORDER BY longest_streak DESC, streak_start) = 1
"""

ACTIVE_CONTRIBUTORS = f"""
WITH {_DAY_VIEWS}
SELECT event_date, count(*) AS daily_actors,
    (SELECT count(DISTINCT actor_login) FROM active earlier
        WHERE earlier.event_date BETWEEN active.event_date - 6 AND active.event_date
    ) AS weekly_actors,
    count(*) FILTER (event_date = cohort_date) AS new_actors
FROM active GROUP BY event_date
"""

CONTRIBUTOR_RETENTION = f"""
WITH {_DAY_VIEWS},
cohorts AS (SELECT cohort_date, count(DISTINCT actor_login) AS cohort_size FROM active GROUP BY ALL)
SELECT cohort_date, (event_date - cohort_date)::INT AS days_later, cohort_size,
    count(*) AS active_actors, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (cohort_date) GROUP BY 1, 2, 3
"""

STAR_FORK_PULL_FUNNEL = f"""
WITH {EVENT_VIEWS},
stars AS (
    SELECT *, min(event_time) FILTER (event_type = 'WatchEvent')
        OVER (PARTITION BY repo_name, actor_login) AS starred_at
    FROM attributed),
forks AS (
    SELECT *, min(event_time) FILTER (event_type = 'ForkEvent' AND event_time >= starred_at)
        OVER (PARTITION BY repo_name, actor_login) AS forked_at
    FROM stars),
journeys AS (
    SELECT repo_name, actor_login, starred_at, forked_at,
        min(event_time) FILTER (event_type = 'PullRequestEvent' AND event_time >= forked_at)
            AS pulled_at
    FROM forks WHERE starred_at IS NOT NULL GROUP BY ALL)
SELECT repo_name, count(*) AS starred, count(forked_at) AS forked, count(pulled_at) AS pulled,
    median((epoch_us(pulled_at) - epoch_us(starred_at)) / 1e6) AS median_seconds
FROM journeys GROUP BY ALL
"""

RELATED_REPOS = f"""
WITH {EVENT_VIEWS},
people AS (FROM links QUALIFY count(*) OVER (PARTITION BY actor_login) <= 50),
sized AS (SELECT *, count(*) OVER (PARTITION BY repo_name) AS audience FROM people),
pairs AS (
    SELECT a.repo_name, b.repo_name AS related_repo, count(*) AS shared_actors,
        count(*) / (max(a.audience + b.audience) - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.actor_login = b.actor_login AND a.repo_name <> b.repo_name
    GROUP BY ALL HAVING shared_actors >= 2)
SELECT repo_name,
    row_number() OVER (PARTITION BY repo_name
        ORDER BY similarity DESC, shared_actors DESC, related_repo)::INT AS place,
    related_repo, shared_actors, similarity
FROM pairs QUALIFY place <= 5
"""

LOCKSTEP_STARS = f"""
WITH {EVENT_VIEWS},
stars AS (
    SELECT repo_name, minute_start, actor_login FROM attributed WHERE event_type = 'WatchEvent'
    GROUP BY 1, 2, 3 QUALIFY count(*) OVER (PARTITION BY repo_name, minute_start) <= 100)
SELECT a.actor_login AS actor_a, b.actor_login AS actor_b,
    count(DISTINCT repo_name) AS shared_repos,
    min(minute_start) AS first_minute, max(minute_start) AS last_minute
FROM stars a JOIN stars b USING (repo_name, minute_start)
WHERE a.actor_login < b.actor_login GROUP BY ALL HAVING shared_repos >= 3
"""
