"""SHA-256 of texts that are too many to join in one cell."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type


def ordered_sha256(rows: DataFrame, by: Sequence[str], order: Sequence[str], value: str, separator: str) -> DataFrame:
    """Per ``by`` group the hexadecimal SHA-256 of its values, joined in ``order``.

    Returns ``by`` and ``sha256``. A group is read in sorted order and hashed as
    it comes, so its size does not matter for memory. A null value counts as
    empty.
    """
    by = list(by)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest, keys, digests = None, None, [], []
        for batch in batches:
            own = list(zip(*[batch.column(i).to_pylist() for i in range(len(by))]))
            for k, text in zip(own, batch.column(len(by)).to_pylist()):
                if digest is None or k != key:
                    if digest is not None:
                        keys.append(key)
                        digests.append(digest.hexdigest())
                    key, digest = k, hashlib.sha256()
                else:
                    digest.update(separator.encode())
                digest.update((text or "").encode())
            if keys:
                yield made(keys, digests)
                keys, digests = [], []
        if digest is not None:
            yield made([*keys, key], [*digests, digest.hexdigest()])

    def made(keys: list[tuple], digests: list[str]) -> pa.RecordBatch:
        columns = [pa.array(column, kind) for column, kind in zip(zip(*keys), kinds)]
        return pa.RecordBatch.from_arrays([*columns, pa.array(digests, pa.string())], [*by, "sha256"])

    kinds = [to_arrow_type(rows.schema[c].dataType) for c in by]
    sorted_rows = rows.select(*by, value, *order).repartition(*by).sortWithinPartitions(*by, *order)
    return sorted_rows.mapInArrow(run, rows.select(*by).schema.add("sha256", "string"))
