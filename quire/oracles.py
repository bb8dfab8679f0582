"""DuckDB SQL stating what each query returns, for tests over the same tables.

Each statement lives beside its query's code as a module constant; this
module only gathers them by query name.
"""


def all_sql() -> dict[str, str]:
    from quire.operators import features, fetch, links, text
    from quire.streaming import links as streams
    out = {}
    for mod in (links, fetch, text, features, streams):
        out.update(getattr(mod, "ORACLE_SQL", {}))
    return out
