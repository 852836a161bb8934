"""Putting finished files in the place of others, all together or not at all.

Plain Parquet folders have no transactions.  New files are written completely in a
folder of their own first.  Then the moves that put them in place are noted down and
made.  A job that stops before the note is complete has changed nothing; one that
stops later is finished from the note by the next writer.  Moving a file twice does
no harm.  Files that were replaced are kept under ``_replaced`` in the same root,
where readers don't look, until someone removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.folders import entry_names, move, path_exists, read_note, write_note
from vendora.operators.likely import mark_likely, with_partner
from vendora.scratch import COMPRESSION


def staging_folder(root: str) -> str:
    """A new folder inside ``root`` to write the next content of its tables in."""
    return f"{root.rstrip('/')}/_staged/{uuid.uuid4().hex}"


def finish_moves(spark: SparkSession, root: str) -> None:
    """Make the noted moves that a stopped job left undone, if there are any."""
    note = f"{root.rstrip('/')}/_moves.json"
    try:
        moves = json.loads(read_note(spark, note) or "[]")
    except ValueError:  # the job stopped while it wrote the note, before the first move
        moves = []
    for source, target in moves:
        if path_exists(spark, source) and not path_exists(spark, target):
            move(spark, source, target)
    if moves:
        write_note(spark, note, "[]")


def move_together(spark: SparkSession, root: str, moves: Iterable[tuple[str, str]]) -> None:
    """Make all moves, in order; a job that stops half way is finished by ``finish_moves``."""
    write_note(spark, f"{root.rstrip('/')}/_moves.json", json.dumps(list(moves)))
    finish_moves(spark, root)


def table_moves(root: str, staged: str, tables: Iterable[str]) -> list[tuple[str, str]]:
    """Moves that put each staged table in the place of the one under ``root``."""
    root, old = root.rstrip("/"), f"{root.rstrip('/')}/_replaced/{uuid.uuid4().hex}"
    return [pair for t in tables for pair in ((f"{root}/{t}", f"{old}/{t}"), (f"{staged}/{t}", f"{root}/{t}"))]


def stage_rows(rows: DataFrame, root: str, table: str, staged: str, replaced: DataFrame) -> list[tuple[str, str]]:
    """Write ``rows`` and return the moves that put them in the place of all rows with a key in ``replaced``.

    Only files that hold such a key are written anew; their other rows are kept
    as they are.  ``replaced`` has one column, named as in the table.
    """
    spark, path, (key,) = rows.sparkSession, f"{root.rstrip('/')}/{table}", replaced.columns
    stored = spark.read.parquet(path)
    replaced = replaced.select(F.col(key).cast(stored.schema[key].dataType))
    holding = with_partner(stored.select(key, F.col("_metadata.file_name").alias("file")), replaced, [key])
    # one short row per file, however many keys there are
    files = [row.file for row in holding.select("file").distinct().collect()]
    if files:
        held = spark.read.schema(stored.schema).parquet(*[f"{path}/{name}" for name in files])
        marked = mark_likely(held, replaced, [key])
        apart, likely = marked.where("not likely").drop("likely"), marked.where("likely").drop("likely")
        kept = apart.unionByName(likely.join(replaced, key, "left_anti"))
        rows = rows.select(stored.columns).unionByName(kept)
    rows.write.parquet(f"{staged}/{table}", compression=COMPRESSION)
    return _file_moves(spark, root, table, staged, files)


def _file_moves(spark: SparkSession, root: str, table: str, staged: str, replaced: Iterable[str]) -> list[tuple[str, str]]:
    root, old = root.rstrip("/"), f"{root.rstrip('/')}/_replaced/{uuid.uuid4().hex}"
    out = [(f"{root}/{table}/{name}", f"{old}/{table}/{name}") for name in replaced]
    new = [name for name in entry_names(spark, f"{staged}/{table}") if name.endswith(".parquet")]
    return out + [(f"{staged}/{table}/{name}", f"{root}/{table}/{name}") for name in new]
