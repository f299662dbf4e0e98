"""The steps that run as Python on the executors, on Arrow batches.

The module is pickled by value, so executors need only pandas, not this
package, to run these steps.
"""

from __future__ import annotations

import hashlib
import sys
import unicodedata
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def canonical_brand_texts(texts: pd.Series) -> pd.Series:
    """Unicode NFC, surrounding white space removed, then default lower case."""
    return texts.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


FILE_DIGEST_SCHEMA = "file_key STRING, lines BIGINT, line_bytes BIGINT, md5 STRING"


def file_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """MD5, line count and byte count of each file, over lines sorted by
    (file_key, line_no), each line followed by a newline.

    The digest is updated once per run of equal keys in each Arrow batch, so a
    file of any size is hashed in the memory of one batch.
    """
    key, digest, lines, size = None, None, 0, 0
    for pdf in batches:
        if pdf.empty:
            continue
        keys = pdf["file_key"]
        starts = list(keys.ne(keys.shift()).to_numpy().nonzero()[0]) + [len(keys)]
        done = []
        for a, b in zip(starts[:-1], starts[1:]):
            run_key = keys.iat[a]
            if run_key != key:
                if key is not None:
                    done.append((key, lines, size, digest.hexdigest()))
                key, digest, lines, size = run_key, hashlib.md5(), 0, 0
            body = ("\n".join(pdf["line"].iloc[a:b]) + "\n").encode("utf-8")
            digest.update(body)
            lines += b - a
            size += len(body)
        if done:
            yield pd.DataFrame(done, columns=["file_key", "lines", "line_bytes", "md5"])
    if key is not None:
        yield pd.DataFrame([(key, lines, size, digest.hexdigest())], columns=["file_key", "lines", "line_bytes", "md5"])
