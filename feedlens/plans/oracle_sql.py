"""The DuckDB SQL stating each report's result, by report name."""

from feedlens.plans import archive_sql, corpus_sql, feed_sql, statuses_sql


def oracle_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for module in (feed_sql, corpus_sql, statuses_sql, archive_sql):
        out.update(module.SQL)
    return out
