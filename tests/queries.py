"""Look up a job of the library by its query name."""

from millrace.plans import (analytics, change_feed, defects, exports, layers, models, monitoring, quality,
                            refunds, star_schema, steps, table_tests)
from millrace.streaming import runs as streaming_runs

MODULES = (layers, quality, analytics, defects, exports, models, steps, monitoring, refunds, change_feed, star_schema,
           table_tests, streaming_runs)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
