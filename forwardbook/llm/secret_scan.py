"""Detect and mask credentials in documents, including those hidden by nested encodings.

Each text seeds a worklist. Every layer taken from it is scanned and then passed to the decoders, which
enqueue whatever they can decode: URL and Unicode escapes, UTF-16, base64, and compressed streams.
Scanning ends when no decoder yields a new layer. Each layer tracks its source offsets, so findings are
always reported as spans of the original text. A long stream is scanned in overlapping parts as it
is decompressed, so its content never has to fit into memory.

The job is a single pass without a shuffle.
"""

import binascii
import bz2
import html
import lzma
import math
import re
import unicodedata
import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain
from typing import NamedTuple
from urllib.parse import unquote_plus

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    make_valid_utf8,
    sha2,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

# One pattern per kind of secret. Findings with the same start offset are sorted in this order.
SECRET_PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{14,}"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
}
MIN_ASSIGNED_VALUE_LENGTH = 12
# Content beyond the caller's decompression limit cannot be verified as clean, so it is reported as this kind.
OPAQUE = "opaque"
KINDS = [*SECRET_PATTERNS, OPAQUE]

# Invisible characters that can split a secret, and the full-width forms of ASCII.
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
FULL_WIDTH_RANGE = "\uff01-\uff5e"
ESCAPE_START = re.compile(rf"[%\\&{INVISIBLE_CHARS}{FULL_WIDTH_RANGE}]")
# The body of an escape that decodes to "%", "\" or "&". It follows one of those characters, literal or escaped.
NESTED_ESCAPE = (
    r"(?:(?<=%)|(?<=25)|(?<=25;)|(?<=37;))(?:u00)?(?:25|26|5[Cc])"
    r"|(?:(?<=\\)|(?<=5[Cc])|(?<=5[Cc];)|(?<=92;))(?:x|u00|U000000)(?:25|26|5[Cc])"
    r"|(?:(?<=&)|(?<=26)|(?<=26;)|(?<=38;)|(?<=amp;))(?:amp;|#0{0,5}(?:37|38|92);|#[xX]0{0,4}(?:25|26|5[Cc]);)"
)
ESCAPE = re.compile(
    # A deeply nested escape collapses to its last level in one step. Shallower ones decode one level at a time
    # with the rest of the line, which may be a compressed stream that is valid at only one level.
    rf"(?P<nested>[%\\&](?P<last_level>{NESTED_ESCAPE}){{16,}})"
    r"|(?P<url>%[0-9A-Fa-f]{2}(?:%[89ABab][0-9A-Fa-f]){0,3}"
    # Form encoding writes a space as "+". Decode it only next to an escaped ":" or "="; elsewhere it may be base64.
    r"|\+(?=%3[ADad])|(?<=%3[ADad])\+)"
    r"|(?P<code>[%\\]u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\x[0-9A-Fa-f]{2})"
    r"|(?P<entity>&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};|&(?:amp|quot|apos|equals|colon);)"
    r"""|(?P<quoted>\\["'/\\nrt])"""
    rf"|(?P<invisible>[{INVISIBLE_CHARS}])|(?P<wide>[{FULL_WIDTH_RANGE}])"
)
CONTROL_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
# ASCII encoded as UTF-16, in either byte order, has a null byte between its characters.
UTF16 = re.compile(r"[\t-~](?:\x00[\t-~]){15,}")
# Standard or URL-safe base64. The shortest secret encodes to 22 characters, and a full line may wrap to the next.
BASE64 = re.compile(
    r"[A-Za-z0-9+/_-]{22,}(?:(?<=[A-Za-z0-9+/_-]{60})\r?\n[A-Za-z0-9+/_-]+)*={0,2}"
)
TO_STANDARD_BASE64 = str.maketrans("-_", "+/", "\r\n=")
# Magic bytes of compressed streams. The zlib header is too common to search for, so it only matches at the start.
STREAM_START = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\A\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY)"
    rb"|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)"
)
DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(zlib.MAX_WBITS | 16),
    "zlib": zlib.decompressobj,
    "deflate": lambda: zlib.decompressobj(-zlib.MAX_WBITS),
    "bzip2": bz2.BZ2Decompressor,
    "xz": lambda: lzma.LZMADecompressor(memlimit=1 << 27),
    "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
}
# Streams are read in chunks of this size. Only bzip2 can expand one beyond about 2 MB, so its output is capped.
CHUNK_BYTES = 64
OUTPUT_BYTES = 1 << 21
# Deflate's maximum compression ratio, used as the baseline for detecting decompression bombs.
DEFLATE_RATIO = 1032
# Minimum overlap between the parts of a long stream. Each part starts at a delimiter, outside any encoded run.
OVERLAP_BYTES = 1 << 16
UP_TO_LAST_DELIMITER = re.compile(
    rb"(?s).*(?:[\t ,<>(){}\[\]|]|\x00\x00|\n(?<![A-Za-z0-9+/_\x00\r-]{60}\n))"
)
# Part size as a multiple of (document length + 512 KiB), unless max_expansion overrides it.
PART_EXPANSION = 16
# A contiguous encoded run must be decoded whole. With a limit set, a part may grow by this factor to hold one.
MAX_RUN_PARTS = 4

FINDING_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("layers", pa.string()),
    ]
)
SCAN_RESULT_TYPE = pa.struct(
    [("secrets", pa.list_(FINDING_TYPE)), ("masked_text", pa.string())]
)


@dataclass(frozen=True)
class Layer:
    """Text decoded from the characters ``start`` to ``end`` of a document.

    If it maps character by character, ``sources`` holds each character's start and end offsets in the document.
    Invalid UTF-8 bytes are kept as lone surrogates, so that a later decoder can recover them.
    ``opaque`` indicates that part of the span could not be decoded.
    """

    text: str
    start: int
    end: int
    decoders: tuple[str, ...] = ()
    sources: np.ndarray | None = None
    opaque: bool = False

    def locate(self, start, end):
        """Map a span of this layer to document offsets. Also accepts arrays of spans."""
        if not self.decoders:
            return start, end
        if self.sources is None:
            return np.full_like(start, self.start), np.full_like(end, self.end)
        return self.sources[0, start], self.sources[1, end - 1]

    def unwrap(
        self,
        start: int,
        end: int,
        decoder: str,
        text: str,
        sources: np.ndarray | None = None,
    ) -> "Layer":
        doc_start, doc_end = self.locate(start, end)
        return Layer(
            text, int(doc_start), int(doc_end), (*self.decoders, decoder), sources
        )


@dataclass
class ExpansionBudget:
    """The number of bytes that may still be decoded before the rest is treated as a decompression bomb."""

    left: float


class DecompressedChunk(NamedTuple):
    """A chunk of decompressed output, the total input bytes read, and whether the stream has ended."""

    content: bytes
    read: int
    ended: bool


def unescape(match: re.Match) -> str:
    escape = match.group()
    if match.lastgroup == "nested":
        last_level = match["last_level"]
        return (
            "&"
            if last_level.endswith(";")
            else "%" if last_level[0].isdigit() else "\\"
        ) + last_level
    if match.lastgroup == "url":
        return unquote_plus(escape, errors="surrogateescape")
    if match.lastgroup == "code":
        code_point = int(escape[2:], 16)
        return (
            "\ufffd"
            if 0xD800 <= code_point <= 0xDFFF or code_point > 0x10FFFF
            else chr(code_point)
        )
    if match.lastgroup == "entity":
        return html.unescape(escape)
    if match.lastgroup == "quoted":
        return CONTROL_ESCAPES.get(escape[1], escape[1])
    return unicodedata.normalize("NFKC", escape) if match.lastgroup == "wide" else ""


def decode_escaped_layers(layer: Layer) -> Iterator[Layer]:
    """Yield each line that contains escapes, unescaped by one level. Secrets never span lines."""
    text, line_end = layer.text, 0
    if not ESCAPE_START.search(text):
        return
    while first_match := ESCAPE.search(text, line_end):
        line_start = text.rfind("\n", 0, first_match.start()) + 1
        line_end = text.find("\n", first_match.end())
        line_end = len(text) if line_end < 0 else line_end
        line = text[line_start:line_end]
        # Literal characters map to their own offsets; decoded characters map to the whole escape sequence.
        starts = np.arange(len(line), dtype=np.int32)
        ends = starts + 1
        keep_mask = np.ones(len(line), bool)
        decoders = set()
        for match in ESCAPE.finditer(line):
            start, end = match.span()
            starts[start:end], ends[start:end] = start, end
            keep_mask[start + len(unescape(match)) : end] = False
            decoders.add(
                "url"
                if match.lastgroup == "url" or match.group().startswith(("%2", "%5"))
                else "unicode"
            )
        sources = np.stack(
            layer.locate(line_start + starts[keep_mask], line_start + ends[keep_mask])
        )
        yield layer.unwrap(
            line_start,
            line_end,
            "+".join(sorted(decoders)),
            ESCAPE.sub(unescape, line),
            sources,
        )


def decode_utf16_layers(layer: Layer) -> Iterator[Layer]:
    """Yield each run of UTF-16-encoded ASCII with its null bytes removed."""
    if "\x00" not in layer.text:
        return
    for match in UTF16.finditer(layer.text):
        offsets = np.arange(*match.span(), 2, dtype=np.int32)
        yield layer.unwrap(
            *match.span(),
            "utf16",
            match.group()[::2],
            np.stack(layer.locate(offsets, offsets + 1)),
        )


def decode_base64_layers(layer: Layer) -> Iterator[Layer]:
    """Decode each base64 run at all four alignments, since it may directly follow other letters."""
    for match in BASE64.finditer(layer.text):
        encoded = match.group().translate(TO_STANDARD_BASE64)
        for offset in range(4):
            aligned = encoded[offset:]
            data = binascii.a2b_base64(
                (aligned[:-1] if len(aligned) % 4 == 1 else aligned) + "=="
            )
            yield layer.unwrap(
                *match.span(), "base64", data.decode(errors="surrogateescape")
            )


def decompress(
    codec: str, stream: memoryview, intact: float = math.inf, given: int = 0
) -> Iterator[DecompressedChunk]:
    """Decompress a stream incrementally.

    A corrupt stream yields the content before the corruption, which is still readable despite a bad checksum. To
    recover it, the stream is retried byte by byte after the first ``intact`` bytes, skipping ``given`` output bytes.
    """
    decompressor = DECOMPRESSORS[codec]()
    bytes_in = 0
    bytes_out = 0
    chunk_start = 0
    has_pending_output = False
    limit_args = (OUTPUT_BYTES,) if codec == "bzip2" else ()
    while (has_pending_output or bytes_in < len(stream)) and not decompressor.eof:
        chunk = b""
        if not has_pending_output:
            chunk_start = bytes_in
            chunk = stream[
                bytes_in : bytes_in + (CHUNK_BYTES if bytes_in < intact else 1)
            ]
        try:
            content = decompressor.decompress(chunk, *limit_args)
        except (OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
            if intact == math.inf and codec != "deflate":
                yield from decompress(
                    codec, stream, intact=chunk_start, given=bytes_out
                )
            return
        bytes_in += len(chunk)
        yield DecompressedChunk(
            content[max(given - bytes_out, 0) :],
            bytes_in - len(decompressor.unused_data),
            decompressor.eof,
        )
        bytes_out += len(content)
        has_pending_output = codec == "bzip2" and len(content) == OUTPUT_BYTES


def measure_stream(
    codec: str, stream: memoryview, max_bytes: float, max_ratio: int = 0
) -> tuple[int, int, bool]:
    """Return a stream's decompressed size, the input bytes read, and whether its end was reached.

    Reading stops once the output exceeds both ``max_bytes`` and ``max_ratio`` times the bytes read.
    """
    size, bytes_read, eof = 0, 0, False
    for content, bytes_read, eof in decompress(codec, stream):
        size += len(content)
        if size > max(max_bytes, max_ratio * bytes_read):
            break
    return size, bytes_read, eof


def find_stream_starts(data: bytes) -> list[tuple[str, int]]:
    """Return the codec and offset of each candidate stream. Raw deflate has no magic bytes, so it is always tried."""
    return [
        ("deflate", 0),
        *((match.lastgroup, match.start()) for match in STREAM_START.finditer(data)),
    ]


def find_next_part_start(part: bytes, budget: ExpansionBudget) -> int:
    """Return the offset in ``part`` where the next part must start to avoid splitting an encoded run or stream."""
    end = len(part) - OVERLAP_BYTES
    for codec, first_byte in reversed(find_stream_starts(part)):
        if first_byte < end:
            size, bytes_read, _ = measure_stream(
                codec, memoryview(part)[first_byte:], budget.left
            )
            budget.left -= size
            if first_byte + bytes_read == len(part) or budget.left < 0:
                end = first_byte
    prefix_match = UP_TO_LAST_DELIMITER.match(part, 0, end)
    return prefix_match.end() if prefix_match else 0


def iter_overlapping_parts(
    chunks: Iterator[DecompressedChunk], part_bytes: int, budget: ExpansionBudget
) -> Iterator[tuple[bytes, bool]]:
    """Yield decompressed content in overlapping parts, flagging each part that splits a run too long to buffer."""
    buffer, flush_threshold = bytearray(), part_bytes
    for chunk in chunks:
        if len(buffer) > flush_threshold and chunk.content:
            part = bytes(buffer)
            next_start = find_next_part_start(part, budget)
            if next_start or (
                budget.left < math.inf and len(part) > MAX_RUN_PARTS * part_bytes
            ):
                yield part, not next_start
                del buffer[: next_start or -OVERLAP_BYTES]
            flush_threshold = len(buffer) + (
                part_bytes if budget.left < math.inf else max(part_bytes, len(buffer))
            )
        buffer += chunk.content
    yield bytes(buffer), False


def decode_compressed_layers(
    layer: Layer, part_bytes: int, budget: ExpansionBudget, max_ratio: int
) -> Iterator[Layer]:
    """Yield the content of each compressed stream in a decoded layer, in parts of about ``part_bytes``.

    Each stream refills the budget to ``max_ratio`` times its length, so a bomb does not starve later streams.
    Raw deflate is accepted only if it spans exactly the whole layer.
    """
    data = layer.text.encode(errors="surrogateescape")
    char_end_offsets = None
    for codec, first_byte in find_stream_starts(data):
        stream = memoryview(data)[first_byte:]
        size, bytes_read, eof = measure_stream(codec, stream, budget.left, max_ratio)
        exceeds_budget = size > max(budget.left, max_ratio * bytes_read)
        if not size or (
            codec == "deflate"
            and not exceeds_budget
            and not (eof and bytes_read == len(data))
        ):
            continue
        budget.left = max(budget.left, max_ratio * bytes_read)
        first_char, last_char = 0, len(layer.text) - 1
        if layer.sources is not None:
            if char_end_offsets is None:
                char_end_offsets = np.cumsum(
                    [len(char.encode(errors="surrogateescape")) for char in layer.text]
                )
            last_byte = first_byte + bytes_read - 1 if eof else len(data) - 1
            first_char, last_char = np.searchsorted(
                char_end_offsets, [first_byte, last_byte], "right"
            )
        for part, splits_run in iter_overlapping_parts(
            decompress(codec, stream), part_bytes, budget
        ):
            budget.left -= len(part)
            inner_layer = layer.unwrap(
                first_char, last_char + 1, codec, part.decode(errors="surrogateescape")
            )
            yield replace(inner_layer, opaque=splits_run)
            if budget.left < 0:
                yield replace(inner_layer, text="", opaque=True)
                break
        if budget.left < 0 and not max_ratio:
            yield replace(layer, text="", opaque=True)
            return


def scan_text(
    text: str, max_expansion: int | None = None
) -> list[tuple[str, int, int, str]]:
    """Return the findings in a text as (kind, start, end, layers), each with its shortest decoder path."""
    expansion = max_expansion or PART_EXPANSION
    part_bytes = expansion * (len(text) + (1 << 19))
    max_ratio = expansion * DEFLATE_RATIO
    max_bytes = part_bytes if max_expansion else math.inf
    text_budget = ExpansionBudget(max_bytes + max_ratio * len(text))
    stream_budget = ExpansionBudget(max_bytes)
    seen_depths, findings = {}, {}

    def add_finding(kind: str, start: int, end: int, decoders: tuple[str, ...]) -> None:
        key = (int(start), KINDS.index(kind), int(end))
        findings[key] = min(findings.get(key, decoders), decoders, key=len)

    # Each layer being decompressed has its own worklist, which is drained before the next part is produced.
    stack = [(deque([Layer(text, 0, len(text))]), iter(()))]
    while stack:
        worklist, parts = stack[-1]
        layer = worklist.popleft() if worklist else next(parts, None)
        if layer is None:
            stack.pop()
            continue
        if layer.opaque:
            add_finding(OPAQUE, layer.start, layer.end, layer.decoders)
        if layer.decoders:
            # Deduplicate layers by span and text: a cycle or a different decoding order can reach the same one.
            layer_key = (
                layer.start,
                layer.end,
                xxhash.xxh3_128_digest(layer.text.encode(errors="surrogatepass")),
            )
            if seen_depths.get(layer_key, math.inf) <= len(layer.decoders):
                continue
            seen_depths[layer_key] = len(layer.decoders)

        for kind, pattern in SECRET_PATTERNS.items():
            for match in pattern.finditer(layer.text):
                if kind != "assign" or len(match.group(2)) >= MIN_ASSIGNED_VALUE_LENGTH:
                    add_finding(kind, *layer.locate(*match.span()), layer.decoders)

        in_stream = len(stack) > 1
        budget = stream_budget if in_stream else text_budget
        for inner_layer in chain(
            decode_escaped_layers(layer),
            decode_utf16_layers(layer),
            decode_base64_layers(layer),
        ):
            budget.left -= len(inner_layer.text)
            if budget.left < 0:
                add_finding(
                    OPAQUE, inner_layer.start, inner_layer.end, inner_layer.decoders
                )
            else:
                worklist.append(inner_layer)
        if layer.decoders:
            # Nested streams do not refill the budget; otherwise their expansion ratios would multiply.
            stack.append(
                (
                    deque(),
                    decode_compressed_layers(
                        layer, part_bytes, stream_budget, 0 if in_stream else max_ratio
                    ),
                )
            )
    return [
        (KINDS[kind], start, end, ">".join(path))
        for (start, kind, end), path in sorted(findings.items())
    ]


def find_secrets(
    docs: DataFrame, mask: str = "<SECRET>", max_expansion: int | None = None
) -> DataFrame:
    """Add ``secrets`` and ``masked_text`` columns to ``docs``, replacing any existing columns with those names.

    ``secrets`` is an array of structs with ``kind``, ``start``, ``end`` (code points, end exclusive) and ``layers``,
    sorted by start and then kind. ``layers`` lists the decoders outermost first, such as ``url>base64>gzip``, and
    is empty for a plaintext secret. For escapes, the span covers just the secret. For base64 or
    compression, it covers the whole encoded run. ``masked_text`` replaces each merged span with ``mask``.

    By default, all layers are decoded and all streams are read in full, in parts; only a contiguous run is buffered
    whole. To guard against decompression bombs, set ``max_expansion``: decompression stops once a stream exceeds that
    multiple of deflate's maximum ratio. The unread remainder is reported as ``opaque``, never treated as clean,
    as is any contiguous run within a stream that is longer than four parts.

    Rows are scanned independently, so ids may be null or duplicated. A null text has no secrets and stays null, and
    empty input returns no rows.
    """

    @arrow_udf(from_arrow_type(SCAN_RESULT_TYPE))
    def scan_batch(texts: pa.Array) -> pa.Array:
        results = []
        for value in texts:
            text = value.as_py() or ""
            findings = scan_text(text, max_expansion)
            parts, cursor = [], 0
            for _, start, end, _ in findings:
                if start >= cursor:
                    parts += [text[cursor:start], mask]
                cursor = max(cursor, end)
            # Most texts are clean; return null for those to avoid sending them back to the JVM.
            results.append(
                (findings, "".join(parts) + text[cursor:] if findings else None)
            )
        return pa.array(results, SCAN_RESULT_TYPE)

    return docs.withColumn("secrets", scan_batch(make_valid_utf8("text"))).withColumns(
        {
            "masked_text": coalesce("secrets.masked_text", "text"),
            "secrets": col("secrets.secrets"),
        }
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's plaintext secrets, along with the spans of all its secrets."""
    scanned = find_secrets(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    plaintext_secrets = F.filter("secrets", lambda secret: secret.layers == "")

    def count_plaintext_secrets(kind: str) -> Column:
        return F.size(
            F.filter(plaintext_secrets, lambda secret: secret.kind == kind)
        ).cast("long")

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *[count_plaintext_secrets(kind).alias(f"n_{kind}") for kind in SECRET_PATTERNS],
        sha2(format_spans(plaintext_secrets), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        (F.size("secrets") - F.size(plaintext_secrets)).cast("long").alias("n_encoded"),
    )
