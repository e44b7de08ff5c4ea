"""Predefined queries over a corpus directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from fillscope.functions.expressions import double_literal, aliased_columns
from fillscope.llm import (
    embedding_dedup,
    exact_dedup,
    mixing,
    personal_data,
    recipes,
    secret_scan,
    simhash,
    token_alignment,
    token_files,
    url_filter,
    whitening,
)
from fillscope.llm.recipes import documents
from fillscope.llm.tables import read_table
from fillscope.plans.parallel import repartition_for_decoding
from fillscope.plans.scratch import scratch_path


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group."""
    docs = documents(spark, data_dir)
    return simhash.find_near_duplicates(
        docs, recipes.SHINGLE_WORDS, recipes.MAX_HAMMING_DISTANCE
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation.

    Each page is labelled from its own HTML: it is good if it contains enough visible prose.
    """
    pages = read_table(spark, data_dir, "pages")
    return url_filter.filter_urls(
        pages, url_filter.label_prose_quality(pages), recipes.URL_RULES
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return recipes.encode_and_verify_pieces(documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts of likely live and example secrets.

    Each document is treated as a repository, and its source as the owner.
    """
    docs = documents(spark, data_dir)
    base_findings = (
        f"filter(findings, f -> f.kind != '{secret_scan.OWNED_TOKEN_DETECTOR.kind}')"
    )
    return secret_scan.scan_secrets(docs, repository="doc_id", owner="source").select(
        "doc_id",
        *aliased_columns(
            n_assign=_count_findings("f.kind = 'assign'"),
            n_access=_count_findings("f.kind = 'access'"),
            n_hex=_count_findings("f.kind = 'hex'"),
            base_sha256=f"sha2({_format_findings(base_findings)}, 256)",
            spans=_format_findings("findings"),
            n_live=_count_findings("f.status = 'live'"),
            n_example=_count_findings("f.status = 'example'"),
            live_spans=_format_findings("filter(findings, f -> f.status = 'live')"),
        ),
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain membership, sampling rate and copy count for the target mix."""
    classifier = recipes.train_language_classifier(spark, data_dir)
    memberships = classifier.memberships(documents(spark, data_dir))
    return mixing.fit_mix(memberships, recipes.TARGET_WEIGHTS).rates.select(
        "doc_id",
        "n_tokens",
        "rate",
        "copies",
        *aliased_columns(
            **{
                f"share_{name}": f"membership['{name}']"
                for name in recipes.TARGET_WEIGHTS
            }
        ),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and its connected component."""
    vectors = read_table(spark, data_dir, "embeddings")
    return embedding_dedup.find_embedding_duplicates(vectors, recipes.MIN_COSINE)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, length and checksum."""
    output_dir = scratch_path(spark, "tokens")
    token_files.write_token_files(documents(spark, data_dir), output_dir)
    stored = token_files.read_token_files(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", *aliased_columns(ids_crc32="crc32(ids)")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and identify the document to keep in each."""
    return exact_dedup.find_exact_duplicates(documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    scores = recipes.quality_classifier(spark, data_dir).score(
        documents(spark, data_dir)
    )
    return scores.select(
        "doc_id", *aliased_columns(held_out=recipes.IS_HELD_OUT), "score", "predicted"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans and scores, with counts for the high-confidence kinds."""
    kinds = [
        recognizer.kind for recognizer in personal_data.HIGH_CONFIDENCE_RECOGNIZERS
    ]
    base_findings = f"filter(findings, f -> f.kind IN {tuple(kinds)})"
    return personal_data.find_personal_data(documents(spark, data_dir)).select(
        "doc_id",
        *aliased_columns(
            **{f"n_{kind}": _count_findings(f"f.kind = '{kind}'") for kind in kinds},
            base_sha256=f"sha2({_format_findings(base_findings)}, 256)",
            spans=_format_findings("findings"),
            scores="array_join(transform(findings, f -> string(f.score)), ',')",
        ),
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's BPE and SentencePiece tokens and score the links by frequency."""
    aligned = token_alignment.align_tokens(
        repartition_for_decoding(documents(spark, data_dir))
    ).select(
        "doc_id",
        *aliased_columns(
            n_a="bigint(size(a_ids))",
            n_b="bigint(size(b_ids))",
            n_groups="bigint(size(a_sizes))",
            groups_sha256="IF(groups = '', '', sha2(groups, 256))",
        ),
        "a_linked",
        "b_linked",
    )
    count_cols = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return token_alignment.score_links(aligned).documents.select(
        "doc_id", *count_cols, "groups_sha256"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert vectors to fixed point and return their whitened coordinates on the top components.

    For ``n`` vectors with sum ``S``, the ``deviation`` of ``x`` is the exact squared norm of
    ``n * x - S``, or null on 64-bit overflow. A vector with an element that cannot be represented
    in 64-bit fixed point is dropped, like other invalid vectors.
    """
    quantized = read_table(spark, data_dir, "embeddings").select(
        "vec_id",
        *aliased_columns(
            embedding=f"transform(embedding, entry -> {recipes.FIXED_POINT})"
        ),
    )
    model = whitening.fit_whitening(quantized, recipes.WHITENED_COMPONENTS)
    count = model.centre.count
    means = (divmod(total, count) for total in model.centre.sums)
    means_sql = ", ".join(
        f"array({quotient}L, {remainder}L)" for quotient, remainder in means
    )
    diff = (
        f"try_subtract(try_multiply({count}L, try_subtract(entry, mean[0])), mean[1])"
    )
    diffs = f"zip_with(embedding, array({means_sql or 'array(0L, 0L)'}), (entry, mean) -> {diff})"
    deviation = f"aggregate({diffs}, 0L, (so_far, gap) -> try_add(so_far, try_multiply(gap, gap)))"
    variance_ratios = ", ".join(map(double_literal, model.explained))
    return (
        model.apply(quantized)
        .select("vec_id", "whitened", *aliased_columns(deviation=deviation))
        .selectExpr(
            "vec_id", "deviation", "posexplode(whitened) AS (place, coordinate)"
        )
        .selectExpr(
            "vec_id",
            "place + 1 AS component",
            f"{count}L AS n",
            "deviation",
            "coordinate AS whitened",
            f"array({variance_ratios or '0D'})[place] AS explained",
            f"{double_literal(model.identity_error(quantized))} AS identity_error",
        )
    )


def _format_findings(findings: str) -> str:
    span = "concat_ws(':', f.kind, f.start, f.end)"
    return f"array_join(transform({findings}, f -> {span}), ',')"


def _count_findings(condition: str) -> str:
    return f"bigint(size(filter(findings, f -> {condition})))"
