"""Registry of named queries: functions in each package's ``queries`` module that take a session and data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from trialmill.analytics import queries as analytics
from trialmill.changes import queries as changes
from trialmill.curation import queries as curation
from trialmill.delivery import queries as delivery
from trialmill.ingest import queries as ingest
from trialmill.loading import queries as loading
from trialmill.models import queries as models
from trialmill.quality import queries as quality


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (
            loading,
            ingest,
            quality,
            analytics,
            changes,
            curation,
            delivery,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
