"""Find licence phrases and notices in texts by diagonal voting."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coastharm.llm.text_arrays import LOWER, PLAIN_WORD, blocks, gram_hashes, span_hashes, word_bounds
from coastharm.session import ship_package

#: Words in a hashed gram; no template has fewer.
GRAM = 2


@dataclass(frozen=True)
class Template:
    label: str
    words: str
    exact: bool = False  # every place must match word for word
    telling: tuple[str, ...] = ()  # words, such as a version number, that a span must hold where the template has them


PHRASES = (
    Template("gpl", "gnu general public license", exact=True),
    Template("apache", "apache license", exact=True),
    Template("cc-by", "cc by", exact=True),
    Template("mit", "mit license", exact=True),
)

#: Opening words of common notices.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", telling=("gnu general",)),
    Template("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license", telling=("gnu lesser general",)),
    Template("agpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license", telling=("gnu affero general",)),
    Template("gpl-2", "licensed under the gnu general public license version 2", telling=("gnu general", "version 2")),
    Template("gpl-3", "licensed under the gnu general public license version 3", telling=("gnu general", "version 3")),
    Template("lgpl-2.1", "licensed under the gnu lesser general public license version 2 1", telling=("gnu lesser general", "version 2 1")),
    Template("lgpl-3", "licensed under the gnu lesser general public license version 3", telling=("gnu lesser general", "version 3")),
    Template("agpl-3", "licensed under the gnu affero general public license version 3", telling=("gnu affero general", "version 3")),
    Template("apache-2", "licensed under the apache license version 2 0", telling=("version 2 0",)),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", telling=("mozilla public", "v 2 0")),
    Template("epl-2", "made available under the terms of the eclipse public license 2 0", telling=("eclipse public", "license 2 0")),
    Template("cc-by-nc", "licensed under cc by nc 4 0", telling=("by nc 4 0",)),
    Template("cc-by-sa", "licensed under cc by sa 4 0", telling=("by sa 4 0",)),
    Template("cc-by-nc-sa", "licensed under cc by nc sa 4 0", telling=("by nc sa 4 0",)),
)

#: Names in SPDX-License-Identifier lines, as words, and their labels.
IDENTIFIERS = {
    "mit": "mit",
    "isc": "isc",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "unlicense": "unlicense",
    "gpl 2 0": "gpl-2",
    "gpl 3 0": "gpl-3",
    "lgpl 2 1": "lgpl-2.1",
    "lgpl 3 0": "lgpl-3",
    "agpl 3 0": "agpl-3",
    "apache 2 0": "apache-2",
    "mpl 2 0": "mpl-2",
    "epl 2 0": "epl-2",
}
IDENTIFIER_LINES = tuple(Template(label, f"spdx license identifier {name}", telling=(f"identifier {name}",)) for name, label in IDENTIFIERS.items())

#: Share of a notice's grams that a span must hold.
LEAST_COVERAGE = 0.8
#: Words that an edit may add to or take from a notice at one place.
LARGEST_SHIFT = 3


def grams_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Gram hashes in a block, their rows and places in the row, and each row's number of words."""
    data = LOWER[data]
    starts, ends, rows = word_bounds(data, offsets, PLAIN_WORD)
    hashes, first = gram_hashes(span_hashes(data, starts, ends), rows, GRAM)
    row_words = np.searchsorted(rows, np.arange(len(offsets)))
    return hashes.view(np.int64), rows[first], first - row_words[rows[first]], np.diff(row_words)


def all_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's grams with their places, and a gram 0 whose place is its number of words."""
    for batch in batches:
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        for first, offsets, data in blocks(batch["text"]):
            hashes, rows, places, n_words = grams_of(data, offsets)
            own = ids[first : first + len(n_words)]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": np.concatenate([own, own[rows]]),
                    "gram": np.concatenate([np.zeros(len(own), np.int64), hashes]),
                    "place": np.concatenate([n_words, places]),
                }
            )


def template_grams(templates: tuple[Template, ...]) -> list[tuple[int, int, int]]:
    """(gram, template number, place) for all templates; gram 0 stands for the document itself."""
    found = [(0, -1, 0)]
    for _, offsets, data in blocks(pa.array([t.words for t in templates])):
        hashes, rows, places, _ = grams_of(data, offsets)
        found += zip(hashes.tolist(), rows.tolist(), places.tolist(), strict=True)
    return found


def telling_places(template: Template) -> list[int]:
    """Places of the grams that make up a template's telling words."""
    words, places = template.words.split(), []
    for telling in map(str.split, template.telling):
        starts = [i for i in range(len(words)) if words[i : i + len(telling)] == telling]
        places += [i + j for i in starts for j in range(len(telling) - GRAM + 1)]
    return places


def scan(documents: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES + IDENTIFIER_LINES) -> DataFrame:
    """Find every template's places in every whole text.

    All word grams are joined with the templates' grams.  A match votes for its
    diagonal, the place in the text where the template would begin.  An exact
    template stands wherever all its grams vote for one diagonal.  For the
    others, diagonals with two votes or more that lie within a small shift are
    merged, since an added or missing word moves the rest; the span they cover
    is accepted when it holds enough different grams of the template, among them
    those of its telling words, and is not much longer than it.

    Returns a row for each doc_id with n_words and places, an array of (template,
    label, exact, start, coverage).  NULL and empty texts have no words.  Repeated
    rows give one row, and rows without a doc_id are left out.  The
    table of template grams is as small as the templates.
    """
    spark = documents.sparkSession
    ship_package(spark)
    table = spark.createDataFrame(template_grams(templates), "gram long, template int, at long")
    lengths = F.array(*[F.lit(len(t.words.split())) for t in templates])
    exacts = F.array(*[F.lit(t.exact) for t in templates])
    labels = F.array(*[F.lit(t.label) for t in templates])
    telling = F.array(*[F.array(*[F.lit(place) for place in telling_places(t)]).cast("array<int>") for t in templates])

    grams = documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(all_grams, "doc_id long, gram long, place long")
    votes = (
        grams.join(F.broadcast(table), "gram")
        .groupBy("doc_id", "template", (F.col("place") - F.col("at")).alias("diagonal"))
        .agg(F.collect_set("at").alias("held"))
        .withColumn("length", F.when(F.col("template") >= 0, F.get(lengths, "template")))
        .withColumn("exact", F.when(F.col("template") >= 0, F.get(exacts, "template")).otherwise(True))
        .where("template < 0 or size(held) = length - 1 or (not exact and size(held) > 1)")
    )
    before = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(before) > LARGEST_SHIFT)
    spans = (
        votes.withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(before))
        .groupBy("doc_id", "template", "span", "length", "exact")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("held"))).alias("held"),
            F.min(F.col("diagonal") + F.array_min("held")).alias("start"),
            F.max(F.col("diagonal") + F.array_max("held") + GRAM).alias("end"),
        )
        .withColumn("coverage", F.size("held") / (F.col("length") - 1))
        .where(
            (F.col("template") < 0)
            | (
                (F.col("coverage") >= LEAST_COVERAGE)
                & (F.size(F.array_except(F.get(telling, "template"), F.col("held").cast("array<int>"))) == 0)
                & (F.col("end") - F.col("start") <= F.col("length") / LEAST_COVERAGE)
            )
        )
    )
    place = F.struct("template", F.get(labels, "template").alias("label"), "exact", "start", "coverage")
    return spans.groupBy("doc_id").agg(
        F.max(F.when(F.col("template") < 0, F.col("start"))).alias("n_words"),
        F.sort_array(F.collect_list(F.when(F.col("template") >= 0, place))).alias("places"),
    )


def scanned_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of all documents."""
    found = scan(spark.read.parquet(f"{folder}/documents.parquet"))
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform("base", lambda p: p["start"])
    return found.withColumn("base", F.filter("places", lambda p: p["exact"])).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined("base").alias("base_labels"),
        joined("places").alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["coverage"])), F.lit(0.0)).alias("score"),
    )
