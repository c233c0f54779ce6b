"""Binary sample frames to numbers.

A frame is a run of little-endian IEEE samples, 4 bytes (float32) or 8 bytes
(float64) each.  Decoding runs per Arrow batch inside the tasks
(``mapInArrow``); numpy reads each payload in place, and the samples are
built straight into an Arrow list column so NaN samples stay NaN.  The
exploded rows are produced by Spark's ``posexplode`` afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

_DTYPES = {4: np.dtype("<f4"), 8: np.dtype("<f8")}


def decode_frame(payload: bytes | None, width: int | None) -> np.ndarray | None:
    """Samples of one frame as float64; None when the frame is NULL or malformed."""
    if payload is None or width not in _DTYPES or len(payload) % width != 0:
        return None
    return np.frombuffer(payload, dtype=_DTYPES[width]).astype(np.float64)


def with_samples(df: DataFrame, payload: str = "payload", width: str = "width", out: str = "samples") -> DataFrame:
    """Add ``out`` ARRAY<DOUBLE>: the frame's samples, float32 widened exactly; NULL if malformed or NULL."""
    schema = StructType([*df.schema.fields, StructField(out, ArrayType(DoubleType()))])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            payloads = b.column(payload).to_pylist()
            widths = b.column(width).to_pylist()
            offsets, values, valid = [0], [], []
            for p, w in zip(payloads, widths):
                s = decode_frame(p, w)
                valid.append(s is not None)
                if s is not None:
                    values.append(s)
                offsets.append(offsets[-1] + (0 if s is None else len(s)))
            flat = pa.array(np.concatenate(values) if values else np.array([], dtype=np.float64), type=pa.float64())
            mask = pa.array([not v for v in valid], type=pa.bool_())
            samples = pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), flat, mask=mask)
            yield pa.RecordBatch.from_arrays([*b.columns, samples], names=[*b.schema.names, out])

    return df.mapInArrow(decode, schema)


def strongest_oscillation(samples: np.ndarray) -> tuple[int | None, float]:
    """Cycles per frame and amplitude of a frame's strongest oscillation; None and 0 when all samples are equal.

    Amplitudes within a relative 1e-9 of the largest count as equal, and the slowest of them wins.
    """
    if (samples == samples[0]).all():
        return None, 0.0
    scale = np.abs(samples).max()
    level = samples / scale
    amplitudes = np.abs(np.fft.rfft(level - level.mean()))[1:] * (2 / len(samples))
    best = int(np.argmax(amplitudes >= amplitudes.max() * (1 - 1e-9)))
    return best + 1, float(amplitudes[best] * scale)


def oscillation(payload: Column, width: Column) -> Column:
    """A struct of ``samples``, ``cycles`` and ``amplitude`` per frame; NULL without samples or with one that is not finite."""
    kind = pa.struct([("samples", pa.int32()), ("cycles", pa.int32()), ("amplitude", pa.float64())])

    @F.arrow_udf("struct<samples:int,cycles:int,amplitude:double>")
    def analyse(payloads: pa.Array, widths: pa.Array) -> pa.Array:
        found = []
        for p, w in zip(payloads.to_pylist(), widths.to_pylist()):
            samples = decode_frame(p, w)
            if samples is None or not len(samples) or not np.isfinite(samples).all():
                found.append(None)
            else:
                cycles, amplitude = strongest_oscillation(samples)
                found.append({"samples": len(samples), "cycles": cycles, "amplitude": amplitude})
        return pa.array(found, kind)

    # Otherwise a filter on the result would make Spark analyse every frame twice.
    return analyse.asNondeterministic()(payload, width)


def frame_is_valid(payload: Column, width: Column) -> Column:
    """True when the payload splits into whole samples of a known width."""
    return payload.isNotNull() & width.isin(4, 8) & ((F.octet_length(payload) % width) == 0)
