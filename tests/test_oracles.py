"""Every job with reference SQL against DuckDB over the same tables, on the smallest scale
and on the copy with NULLs, repeated rows and repeated keys."""

import importlib
import os

import pytest

from conftest import data_root
from oracle import assert_same

MODULES = [
    "sparkfunnel.plans.funnel_jobs",
    "sparkfunnel.plans.experiment_jobs",
    "sparkfunnel.plans.order_jobs",
    "sparkfunnel.plans.revenue_jobs",
    "sparkfunnel.plans.event_jobs",
    "sparkfunnel.plans.session_jobs",
    "sparkfunnel.plans.model_jobs",
    "sparkfunnel.streaming.jobs",
]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(m)
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_") and name != "CURRENT_SESSIONS_SQL":
                fn = getattr(mod, name[:-4].lower(), None)
                if fn is not None:
                    out.append(pytest.param(fn, getattr(mod, name), id=name[:-4].lower()))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", _cases())
def test_matches_reference_sql(spark, job, sql, folder):
    base = os.path.join(data_root(), folder)
    if not os.path.exists(os.path.join(base, "session_log.parquet")):
        pytest.skip(f"no shop tables in {folder}")
    assert_same(job(spark, base), sql, base)
