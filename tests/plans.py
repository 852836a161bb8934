"""Reading physical plans in tests."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import DataFrame


def plan_text(df: DataFrame, mode: str = "formatted") -> str:
    """The text ``df.explain(mode)`` prints."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()


# Physical operators that run Python code on rows.
PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                    "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas", "PythonUDF", "MapInArrow", "FlatMapGroupsInArrow",
                    "FlatMapCoGroupsInArrow")


def runs_python(df: DataFrame) -> bool:
    """Whether the physical plan of ``df`` evaluates Python per row or batch."""
    text = plan_text(df)
    return any(name in text for name in PYTHON_OPERATORS)
