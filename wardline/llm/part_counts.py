"""Build per-page wrappers for hosts with too many parts for a single wrapper.

The parts of such a host are aggregated in a table keyed by *address*: the host, plus the label and the
rank among same-label siblings of every part on the path from the root. Each page is joined to the
host-level counts for its own parts only. No parts are dropped, regardless of how many layouts a host
has, and row size is bounded by page size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, explode, struct, when, xxhash64

from wardline.llm.html_parts import Part
from wardline.llm.main_text import count_prose_chars
from wardline.llm.texts import Batches, map_batches, spread, iter_text_slices
from wardline.llm.wrappers import is_repeating_group, page_expression
from wardline.operators.joins import skew_join
from wardline.storage import materialize

SUM_COLUMNS = ("pages", "occurrences", "characters", "linked")
PARTS_SCHEMA = (
    "page long, place long, address binary, repeated boolean, surroundings long, pages long, occurrences long, "
    "characters long, linked long, constants array<struct<hash: long, length: long>>"
)
CONSTANTS_TYPE = pa.list_(pa.struct({"hash": pa.int64(), "length": pa.int64()}))


def page_key() -> Column:
    """Return a surrogate key hashed from ``host`` and ``text``, since ids may be null or duplicated."""
    return xxhash64("host", "text").alias("page")


def count_parts(pages: DataFrame) -> DataFrame:
    """Return one row per distinct ``page`` with the ``counts`` of its parts, aggregated over all pages of its host."""
    parts = materialize(
        map_batches(
            spread(pages.select(page_key(), "host", "text")), _list_parts, PARTS_SCHEMA
        )
    )
    totals = parts.groupBy("address").agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS),
        F.max("repeated").alias("repeated"),
        when(
            F.min("surroundings") == F.max("surroundings"), F.min("surroundings")
        ).alias("surroundings"),
    )
    grouped_texts = parts.select("address", explode("constants").alias("text")).groupBy(
        "address", "text"
    )
    # Including the page count in the join key keeps only texts found on every page that contains the part.
    constants = grouped_texts.agg(count("*").alias("pages")).join(
        totals, ["address", "pages"], "semi"
    )
    constants = constants.groupBy("address").agg(
        collect_list("text").alias("constants")
    )
    totals = materialize(totals.join(constants, "address", "left"))
    joined = skew_join(
        parts.select("page", "place", "address").distinct(),
        totals,
        "address",
        sample_from=parts,
    )
    counts = struct("place", "repeated", "surroundings", *SUM_COLUMNS, "constants")
    return materialize(joined.groupBy("page").agg(collect_list(counts).alias("counts")))


def build_page_wrapper(page: Part, counts: Sequence[dict]) -> Part:
    """Build a wrapper from a page's parts and their ``counts``."""
    sorted_counts = sorted(counts, key=lambda row: row["place"])
    counts_by_part_id = dict(zip(map(id, page.walk()), sorted_counts, strict=True))

    def build_part(part: Part) -> Part:
        row = counts_by_part_id[id(part)]
        stats = {name: row[name] for name in ("repeated", "surroundings", *SUM_COLUMNS)}
        constants = {text["hash"]: text["length"] for text in row["constants"] or ()}
        return Part(
            part.label, list(map(build_part, part.parts)), constants=constants, **stats
        )

    return build_part(page)


def _list_parts(batches: Batches) -> Batches:
    for batch, htmls in iter_text_slices(batches):
        keys, positions, addresses, parts = [], [], [], []
        for key, host, html in zip(
            batch["page"].to_pylist(), batch["host"].to_pylist(), htmls, strict=True
        ):
            page = page_expression(html)
            count_prose_chars(page)
            address_by_part_id = dict(_iter_addresses([page], host.encode(), Counter()))
            for position, part in enumerate(page.walk()):
                keys.append(key)
                positions.append(position)
                addresses.append(address_by_part_id[id(part)])
                parts.append(part)
        stats = {
            name: [getattr(part, name) for part in parts]
            for name in ("repeated", "surroundings", *SUM_COLUMNS)
        }
        constants = pa.array(
            [list(part.constants.items()) for part in parts], CONSTANTS_TYPE
        )
        yield pa.record_batch(
            {
                "page": keys,
                "place": positions,
                "address": addresses,
                **stats,
                "constants": constants,
            }
        )


def _iter_addresses(
    parts: list[Part], parent_address: bytes, ranks: Counter[str]
) -> Iterator[tuple[int, bytes]]:
    """Yield the object id and address of each part.

    Repeating groups are omitted from their children's paths, because a run that occurs only once has no group.
    """
    for part in parts:
        ranks[part.label] += 1
        address = blake2b(
            parent_address + f"/{ranks[part.label]}/{part.label}".encode(),
            digest_size=16,
        ).digest()
        yield id(part), address
        if is_repeating_group(part):
            yield from _iter_addresses(part.parts, parent_address, ranks)
        elif part.parts:
            yield from _iter_addresses(part.parts, address, Counter())
