"""Handing every row of a stream to a receiver that the caller supplies, without loss or repeats.

Rows are dealt into parts by a hash of their position, so a batch that is repeated has the same rows
in the same parts. A receiver is opened and closed once per part of a batch; it counts a part's
rows only when it is closed without an error, and refuses a part that it holds already.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from typing import Protocol

from pyarrow import fs
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.schemas import POSITION
from logweave.workspace import kept_settings


class Receiver(Protocol):
    def open(self, batch_id: int, part: int) -> bool:
        """Begin a part; False if it was received before."""

    def row(self, row: Row) -> None:
        """Take one row."""

    def close(self, error: Exception | None) -> None:
        """End the part: keep its rows, or forget them if there was an error."""


def deliver_part(receiver: Receiver, batch_id: int, part: int, rows: Iterator[Row]) -> None:
    """Hand one part over; the receiver learns of an error before it is raised."""
    if not receiver.open(batch_id, part):
        return
    try:
        for row in rows:
            receiver.row(row)
    except Exception as e:
        receiver.close(e)
        raise
    receiver.close(None)


def deliver_rows(
    stream: DataFrame,
    make_receiver: Callable[[], Receiver],
    checkpoint: str,
    parts: int = 200,
    position: Sequence[str] = POSITION,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start delivering a stream's rows, on the executors.

    The number of parts is kept beside the checkpoint, since a batch may be repeated after a restart.
    """
    parts = kept_settings(stream.sparkSession, f"{checkpoint}_delivery", lambda: {"parts": parts})["parts"]

    def deliver(batch: DataFrame, batch_id: int) -> None:
        def each(rows: Iterator[tuple[int, Row]]) -> None:
            for part, own in groupby(rows, key=lambda r: r["_part"]):
                deliver_part(make_receiver(), batch_id, part, (r["_row"] for r in own))

        dealt = batch.select(F.pmod(F.xxhash64(*position), F.lit(parts)).alias("_part"), F.struct("*").alias("_row"))
        dealt.repartition("_part").sortWithinPartitions("_part").foreachPartition(each)

    return (stream.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


class FolderReceiver:
    """Keeps each part as one file of JSON lines in a shared folder; a file appears only when complete."""

    def __init__(self, folder: str):
        self.files, self.folder = fs.FileSystem.from_uri(folder)

    def open(self, batch_id: int, part: int) -> bool:
        self.target = f"{self.folder}/{batch_id}-{part}.json"
        if self.files.get_file_info(self.target).type != fs.FileType.NotFound:
            return False
        self.files.create_dir(self.folder, recursive=True)
        # Readers skip names that begin with an underscore.
        self.unfinished = f"{self.folder}/_{uuid.uuid4().hex}"
        self.out = self.files.open_output_stream(self.unfinished)
        return True

    def row(self, row: Row) -> None:
        self.out.write(json.dumps(row.asDict()).encode() + b"\n")

    def close(self, error: Exception | None) -> None:
        self.out.close()
        if error is None:
            self.files.move(self.unfinished, self.target)
        else:
            self.files.delete_file(self.unfinished)
