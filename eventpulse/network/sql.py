"""Reference PageRank in DuckDB SQL for the tests, with its ten iterations unrolled."""

from eventpulse.sources.sql import EVENT_VIEWS

_ITERATION_CTES = ",".join(
    f"""
scores_{iteration + 1} AS (
    SELECT to_kind AS node_kind, to_name AS node_name, count(*) AS degree,
        0.15 / (SELECT count(*) FROM scores_0) + 0.85 * sum(score / degree) AS score
    FROM arcs JOIN scores_{iteration} USING (node_kind, node_name) GROUP BY to_kind, to_name)"""
    for iteration in range(10)
)

INFLUENCE_RANK = f"""
WITH {EVENT_VIEWS},
arcs (node_kind, node_name, to_kind, to_name) AS (
    SELECT 'actor', actor_login, 'repo', repo_name FROM links
    UNION ALL SELECT 'repo', repo_name, 'actor', actor_login FROM links),
scores_0 AS (
    SELECT node_kind, node_name, count(*) AS degree, 1 / count(*) OVER () AS score
    FROM arcs GROUP BY node_kind, node_name),
{_ITERATION_CTES}
FROM scores_10
"""
