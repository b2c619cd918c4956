"""Secrets in text: known patterns, and strings too novel for their surroundings.

Ordinary identifiers repeat what the code around them and common vocabulary
already contain, so next to both they add few compressed bytes. Keys and
passwords add almost all of theirs. A candidate near a word such as "key" or
"login" is reported when its marginal size, by zstandard primed with the
identifier dictionary and the text around it, stays close to its length.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.session import bound_batches

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "novel")

# a context word may be part of a longer name: "_", digits, signs and a change to upper case bound it
CONTEXT = re.compile(r"(?=[a-ceklpst])(?:(?<![a-z])|(?-i:(?=[A-Z][a-z])|(?<=[a-z])(?=[A-Z])))"
                     r"(?:password|passwd|pass|pwd|passphrase|secret|token|credentials?|auth|authorization|bearer|login|signature|"
                     r"(?:api|private|access|client|account|storage|encryption|signing|secret|auth)[ _-]?key|key)"
                     r"(?:(?![a-z])|(?-i:(?<=[a-z])(?=[A-Z])))",
                     re.ASCII | re.IGNORECASE)
REACH = 48                 # characters after a context word in which candidates start
AROUND = 400               # characters on either side that prime the compressor
SHORTEST = 16              # characters of a candidate
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=\-]{{{SHORTEST},}}")
NAME = re.compile(rf"[A-Za-z_\-]{{0,64}}[0-9]?=+(?=[A-Za-z0-9+/_=\-]{{{SHORTEST}}})")     # what a candidate is assigned to
PIECE = 256                # characters of a candidate that are weighed; its span is reported whole
NOVEL = 0.68               # least marginal bytes per character; about 1 in 25 long names in code exceeds it
IDENTIFIERS = b""" abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 0123456789abcdef
xxxxxxxxxxxxxxxx 0000000000000000 ---------------- ________________ ================ https://www.example.com/index.html
public static final void return function import export default const class interface implements extends
username password passwd secret token api_key apikey access_key secret_key client_id client_secret private_key
your_api_key_here your-secret-key changeme placeholder example undefined null true false localhost
configuration environment authorization authentication application/json content-type user-agent timestamp
createElement getElementById toString valueOf hashCode equals length index number string object array
database connection session request response handler manager service factory controller repository """


def _novel_spans(text: str, taken: list[tuple[int, int, str]], compressor: zstandard.ZstdCompressor
                 ) -> list[tuple[int, int, str]]:
    found: dict[int, int] = {}             # start by end
    tried: set[int] = set()
    taken = sorted(taken)
    # of the spans up to each one, the furthest end
    starts, ends = [s[0] for s in taken], list(accumulate((s[1] for s in taken), max))
    run_end = 0                            # of the unbroken run of characters last seen
    for word in CONTEXT.finditer(text):
        at, stop = word.end(), word.end() + REACH + SHORTEST
        while m := CANDIDATE.search(text, at, stop):
            if m.start() >= run_end:
                run_end = CANDIDATE.match(text, m.start()).end()
            name = NAME.match(text, m.start(), min(run_end, m.start() + PIECE))
            start, at = name.end() if name else m.start(), run_end
            if start in tried or at in found:
                continue
            tried.add(start)
            piece = text[start:min(at, start + PIECE)]
            before = bisect_left(starts, at)
            if before and ends[before - 1] > start or not (re.search(r"\d", piece) and re.search(r"[A-Za-z]", piece)):
                continue
            around = IDENTIFIERS + (text[max(0, start - AROUND):start] + "\n"
                                    + text[at:at + AROUND] + "\n").encode("utf-8", "surrogatepass")
            extra = len(compressor.compress(around + piece.encode())) - len(compressor.compress(around))
            if extra >= NOVEL * len(piece):
                found[at] = start
    return [(start, end, "novel") for end, start in found.items()]


def secret_spans(text: str | None, compressor: zstandard.ZstdCompressor) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every secret, by start, then kind; code points, end exclusive."""
    text = text or ""
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    spans += _novel_spans(text, spans, compressor)
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def redact(text: str, spans: list[tuple[int, int, str]], mark: str = "[SECRET]") -> str:
    """Replace every run of overlapping spans by one mark."""
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join(out) + text[at:]


def _label(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        found = [secret_spans(t.as_py(), compressor) for t in batch.column(1)]
        base = [[s for s in spans if s[2] != "novel"] for spans in found]
        count = lambda kind: pa.array([sum(s[2] == kind for s in spans) for spans in found], pa.int64())
        yield pa.record_batch(
            [batch.column(0), count("assign"), count("access"), count("hex"),
             pa.array([hashlib.sha256(_label(b).encode()).hexdigest() for b in base], pa.string()),
             pa.array([_label(s) for s in found], pa.string()), count("novel")],
            names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_novel"])


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Locate the secrets of every whole text; one row per input row.

    Returns the counts per kind, ``spans`` as comma-joined ``kind:start:end``
    and ``base_sha256``, a digest of the spans that the patterns alone find.
    A null text has no spans. Ids may be null or repeated; other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    return (docs.select(F.col(id_column).cast("long"), F.col(text_column))
            .mapInArrow(_scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, "
                        "spans string, n_novel long"))


def redact_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The same rows and columns with every secret in the text replaced by a mark."""
    at = docs.columns.index(text_column)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            texts = (t.as_py() for t in batch.column(at))
            clean_ = [t and redact(t, secret_spans(t, compressor)) for t in texts]
            yield batch.set_column(at, batch.schema.field(at), pa.array(clean_, batch.schema.field(at).type))
    bound_batches(docs.sparkSession)
    return docs.mapInArrow(clean, docs.schema)
