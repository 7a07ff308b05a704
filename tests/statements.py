"""Reference SQL statements keyed by job name, for the jobs that define one."""

from tunerank.cli import JOBS
from tunerank.plans import (
    graphs_sql,
    indexing_sql,
    ingest_sql,
    judging_sql,
    maintenance_sql,
    playlists_sql,
    ranks_sql,
    reranking_sql,
    searches_sql,
    training_sql,
)
from tunerank.streaming import results_sql

_MODULES = (
    graphs_sql,
    indexing_sql,
    ingest_sql,
    judging_sql,
    maintenance_sql,
    playlists_sql,
    ranks_sql,
    reranking_sql,
    searches_sql,
    training_sql,
    results_sql,
)

STATEMENTS = {
    name: getattr(module, name.upper())
    for name in JOBS
    for module in _MODULES
    if hasattr(module, name.upper())
}
