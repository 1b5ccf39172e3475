"""Sectioned seller-report extraction.

A seller report is a sequence of pages of layout-preserving text.  Each page
carries a letterhead; then, per seller, a heading, the seller line, a column
heading, sale lines and a ``Total Venda:`` line.  A line-by-line state machine
turns it into one row per sale attributed to the seller of its section:

====  ===========  =====================================  ==========================
 #    state        line                                   effect
====  ===========  =====================================  ==========================
 1    any          section end (``TOTAL VENDA:``)         start waiting
 2    waiting      noise (letterhead, headings, ...)      drop, even if it is a sale
 3    waiting      neither noise nor sale                 becomes the seller; stop waiting
 4    any          sale                                   emit with the current seller
 5    not waiting  anything else                          drop
====  ===========  =====================================  ==========================

The state starts once per document and survives page breaks.

Distributed form
----------------
The state at a line is a "last non-null value so far": any candidate line
leaves the machine "not waiting" and any end line leaves it "waiting", so
``waiting`` is the last of those events before the line, and the seller is the
last name set while waiting.  Both are windows over the lines of a document.
Documents are a few pages long and only their number grows, so pages are
shuffled once, by document, and everything after that stays in place.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.text import WS, first_column, second_column, strip_ws
from storeledger.functions.values import parse_money

UNKNOWN_SELLER = "Desconhecido"

_D = r"\p{Nd}"
_MONEY = r"(R\$" + WS + r"*[\p{Nd}.,]+)"
# Sale line: customer (shortest), type (ASCII letters and hyphens), dd/dd/dddd,
# number, then three amounts "R$ 1.234,56", separated by white space; the whole
# trimmed line must match.  (?s) lets "." take any character of the line.
SALE_LINE_PATTERN = (
    r"(?s)^(.*?)" + WS + r"+([A-Za-z\-]+)" + WS + "+(" + _D + "{2}/" + _D + "{2}/" + _D + "{4})" + WS
    + "+(" + _D + "+)" + WS + "+" + _MONEY + WS + "+" + _MONEY + WS + "+" + _MONEY + "$"
)
SALE_FIELDS = (
    "cliente",
    "tipo_venda",
    "data_venda",
    "numero_venda",
    "valor_total",
    "comissao_vendedor",
    "comissao_supervisor",
)
# Separator placed between the captured fields of a sale line.
_FIELD_SEP = "\u0001"

# Marker of a section end, matched on the upper-cased line without collapsing spaces.
SECTION_END_MARKER = "TOTAL VENDA:"

# Noise substrings that are part of every report layout: tax id, period and
# title lines, totals, the customer and amount column headings.
STANDARD_NOISE_WORDS = (
    "CNPJ",
    "PERÍODO:",
    "RELATÓRIO",
    "TOTAL",
    "CLIENTE",
    "TIPO DATA",
    "VALOR COMISSÃO",
)
# Contact lines: the area code and e-mail addresses.
CONTACT_MARKERS = ("(88)", "@")
# Column headings of a seller section, matched on the whole compacted line.
SECTION_HEADINGS = ("VENDEDOR SUPERVISOR", "VENDEDOR", "SUPERVISOR")
BARE_DATE_PATTERN = "^" + _D + "{2}/" + _D + "{2}/" + _D + "{4}$"


@dataclass(frozen=True)
class ReportLayout:
    """Layout constants of a seller report.

    ``letterhead_words`` are the upper-case fragments of the company name and
    address printed on each page; they differ per company and are configured
    by the deployment.
    """

    letterhead_words: tuple[str, ...] = ()
    noise_words: tuple[str, ...] = STANDARD_NOISE_WORDS
    contact_markers: tuple[str, ...] = CONTACT_MARKERS
    section_headings: tuple[str, ...] = SECTION_HEADINGS
    section_end_marker: str = SECTION_END_MARKER
    unknown_seller: str = UNKNOWN_SELLER

    @property
    def all_noise_words(self) -> tuple[str, ...]:
        return tuple(self.letterhead_words) + tuple(self.noise_words) + tuple(self.contact_markers)


# The store chain whose reports this deployment reads: company name and address
# fragments printed in the letterhead of every page.
AURORA_LAYOUT = ReportLayout(letterhead_words=("LOJAS AURORA", "AV. DOS IPES", "VALE DO SOL"))


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per (doc_id, page_no): repeated deliveries of a page are copies."""
    return pages.dropDuplicates(["doc_id", "page_no"])


# Stored bytes of pages that one task sorts the lines of: text is compressed to about a quarter in Parquet,
# and split and flagged lines take several times the text.
PAGE_BYTES_PER_TASK = 8 << 20


def dealt_by_document(pages: DataFrame) -> DataFrame:
    """Pages gathered by document, over more tasks the more there are.

    A task holds all its lines in memory to order them, so each gets a bounded
    share of the pages.  The number of tasks is given, as Spark would merge them
    to a few large ones otherwise.  The size is the planner's estimate; pages of
    unknown size are left to the session's settings.
    """
    size = int(pages._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    tasks = max(1 + size // PAGE_BYTES_PER_TASK, pages.sparkSession.sparkContext.defaultParallelism)
    return pages.repartition(tasks, "doc_id") if tasks < 1 << 20 else pages.repartition("doc_id")


def explode_lines(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Split pages into trimmed, non-blank lines.

    ``line_no`` is the 1-based position in the page, counting blank lines.
    Pages with null or empty text give nothing.  Extra page columns named in
    ``keep`` are carried along.
    """
    # Dealt by document first: removing repeats and the windows of
    # classify_lines then need no shuffle of their own.
    keyed = pages.where(F.col("doc_id").isNotNull() & F.col("page_no").isNotNull())
    exploded = distinct_pages(dealt_by_document(keyed)).where(F.col("text").isNotNull() & (F.col("text") != "")).select(
        "doc_id",
        "page_no",
        *keep,
        F.posexplode(F.split(F.col("text"), "\n")).alias("pos", "raw"),
    )
    return exploded.select(
        "doc_id",
        "page_no",
        (F.col("pos") + 1).alias("line_no"),
        strip_ws(F.col("raw")).alias("text"),
        *keep,
    ).where(F.col("text") != "")


def sale_parts(text: Column) -> Column:
    """The seven sale fields of a line joined by a separator, or the line itself when it is no sale.

    One regex evaluation gives both the test (the result differs from the
    line only when the whole line matched) and the fields.
    """
    # Every sale line holds an amount and a date: other lines skip the regex.
    replaced = F.regexp_replace(text, SALE_LINE_PATTERN, _FIELD_SEP.join(f"${i}" for i in range(1, 8)))
    return F.when(text.contains("R$") & text.contains("/"), replaced).otherwise(text)


def is_sale_line(text: Column) -> Column:
    return sale_parts(text) != text


def sale_fields_of(parts: Column) -> list[Column]:
    """The seven fields from :func:`sale_parts` of a sale line, trimmed.

    Fields are taken from the right: the customer is whatever precedes the
    last six, so a separator inside the customer text cannot shift them.
    """
    pieces = F.split(parts, _FIELD_SEP)
    n = F.size(pieces)
    customer = F.array_join(F.slice(pieces, F.lit(1), n - 6), _FIELD_SEP)
    rest = [F.element_at(pieces, k) for k in range(-6, 0)]
    return [strip_ws(customer)] + rest


def with_sale_fields(lines: DataFrame, only: Column | None = None) -> DataFrame:
    """Add the seven sale fields, null where the line is no sale (or ``only`` is false).

    Reuses the ``sale_parts`` column of classified lines when present.
    """
    parts = F.col("sale_parts") if "sale_parts" in lines.columns else sale_parts(F.col("text"))
    cond = (parts != F.col("text")) if only is None else only
    return lines.select(
        "*", *[F.when(cond, v).alias(n) for n, v in zip(SALE_FIELDS, sale_fields_of(parts), strict=True)]
    )


def _word_pattern(word: str) -> str:
    """Regex for a noise word where each space stands for any white-space run."""
    return (WS + "+").join(re.escape(piece) for piece in word.split(" "))


def noise_pattern(layout: ReportLayout) -> str:
    """One regex telling noise lines, applied to the upper-cased trimmed line.

    Equivalent to testing the line with white-space runs collapsed: it
    contains a noise word or contact marker, or it is exactly a bare date
    or a section column heading.
    """
    contains = [_word_pattern(w) for w in layout.all_noise_words]
    whole = [BARE_DATE_PATTERN] + ["^" + _word_pattern(h) + "$" for h in layout.section_headings]
    return "|".join(contains + whole)


def is_noise_line(upper: Column, layout: ReportLayout) -> Column:
    """Whether an upper-cased trimmed line matches :func:`noise_pattern`.

    Most lines are told by plain searches: the regex runs only on lines that hold
    the first piece of a phrase or heading, or are as short as a bare date.
    """
    words = [w for w in layout.all_noise_words if " " not in w]
    phrases = [w for w in layout.all_noise_words if " " in w] + list(layout.section_headings)
    pieces = dict.fromkeys(phrase.split(" ")[0] for phrase in phrases)
    # A date has ten characters; "$" also matches before a line break at the end.
    may_match = reduce(or_, [upper.contains(piece) for piece in pieces], F.char_length(upper) <= 12)
    return reduce(or_, [upper.contains(word) for word in words], F.lit(False)) | (may_match & upper.rlike(noise_pattern(layout)))


def line_flags(lines: DataFrame, layout: ReportLayout) -> DataFrame:
    """Per-line flags of the state machine: end marker, noise and sale."""
    text, upper = F.col("text"), F.col("_upper")
    parsed = lines.select("*", sale_parts(text).alias("sale_parts"), F.upper(text).alias("_upper"))
    return parsed.select(
        *lines.columns,
        "sale_parts",
        upper.contains(layout.section_end_marker).alias("is_end"),
        is_noise_line(upper, layout).alias("is_noise"),
        (F.col("sale_parts") != text).alias("is_sale"),
    )


def classify_lines(lines: DataFrame, layout: ReportLayout = AURORA_LAYOUT) -> DataFrame:
    """Label report lines with the state machine.

    Input: ``doc_id, page_no, line_no, text`` (plus any extra columns).
    Adds ``is_end, is_noise, is_sale`` (line flags), ``waiting`` (state before
    the line), ``seller`` (after the line), ``sets_seller`` (the line opened a
    section), ``kept`` (the line is emitted as a sale), and the locating
    columns ``seller_page, seller_line`` (the line that set the current seller,
    null before the first) and ``section_no`` (number of end lines before this
    one in the document).  ``supervisor`` is the second column of the line that
    set the seller, null if it has none.
    """
    in_document = Window.partitionBy("doc_id").orderBy("page_no", "line_no")
    before = in_document.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_document.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    candidate = ~F.col("is_end") & ~F.col("is_noise") & ~F.col("is_sale")
    now_waiting = F.when(F.col("is_end"), F.lit(True)).when(candidate, F.lit(False))
    flagged = line_flags(lines, layout)
    scanned = flagged.select(
        "*",
        F.coalesce(F.last(now_waiting, ignorenulls=True).over(before), F.lit(True)).alias("waiting"),
        F.coalesce(F.sum(F.col("is_end").cast("int")).over(before), F.lit(0)).alias("section_no"),
    ).withColumn("sets_seller", F.col("waiting") & candidate)
    text = F.col("text")
    opener = F.struct("page_no", "line_no", first_column(text).alias("name"), second_column(text).alias("supervisor"))
    named = scanned.withColumn("_seller", F.last(F.when(F.col("sets_seller"), opener), ignorenulls=True).over(upto))
    return named.select(
        *scanned.columns,
        F.coalesce(F.col("_seller.name"), F.lit(layout.unknown_seller)).alias("seller"),
        (F.col("is_sale") & ~F.col("is_end") & ~(F.col("waiting") & F.col("is_noise"))).alias("kept"),
        F.col("_seller.page_no").alias("seller_page"),
        F.col("_seller.line_no").alias("seller_line"),
        F.col("_seller.supervisor").alias("supervisor"),
    )


def report_lines(pages: DataFrame) -> DataFrame:
    """Ordered, trimmed, non-blank lines of every decoded page."""
    return explode_lines(pages).select("doc_id", "page_no", "line_no", "text")


def sale_line_fields(pages: DataFrame) -> DataFrame:
    """The seven fields of every line matching the sale grammar, whatever the report state."""
    lines = explode_lines(pages).withColumn("_parts", sale_parts(F.col("text")))
    sales = lines.where(F.col("_parts") != F.col("text"))
    fields = sale_fields_of(F.col("_parts"))
    return sales.select(
        "doc_id", "page_no", "line_no", *[v.alias(n) for n, v in zip(SALE_FIELDS, fields, strict=True)]
    )


def classify_report_lines(pages: DataFrame, layout: ReportLayout = AURORA_LAYOUT) -> DataFrame:
    """Every report line with its flags, the state before it and the seller after it."""
    return classify_lines(explode_lines(pages), layout).select(
        "doc_id", "page_no", "line_no", "text", "is_end", "is_noise", "is_sale", "waiting", "seller", "kept"
    )


def seller_sections(classified: DataFrame) -> DataFrame:
    """One row per line that opens a seller section, with the sales it keeps.

    A single aggregate keyed by the opening line: each kept line carries the
    location of the line that set its seller, and the opening line carries
    its own location.
    """
    opener = F.when(F.col("sets_seller"), F.struct("seller", "text"))
    per_section = (
        classified.where(F.col("seller_page").isNotNull() & (F.col("sets_seller") | F.col("kept")))
        .groupBy("doc_id", F.col("seller_page").alias("page_no"), F.col("seller_line").alias("line_no"))
        .agg(F.max(opener).alias("_opener"), F.count(F.when(F.col("kept"), 1)).alias("sales"))
    )
    return per_section.where(F.col("_opener").isNotNull()).select(
        "doc_id", "page_no", "line_no", F.col("_opener.seller").alias("seller"), F.col("_opener.text").alias("text"),
        F.col("sales").cast("bigint").alias("sales"),
    )


DATE_AND_MONEY = _D + "{2}/" + _D + "{2}/" + _D + "{4}"


def dropped_sale_lines(classified: DataFrame) -> DataFrame:
    """Lines that look like sales (a date and an amount) but are not emitted, with the reason."""
    reason = (
        F.when(F.col("is_sale") & F.col("waiting") & F.col("is_noise"), F.lit("noise_while_waiting"))
        .when(F.col("sets_seller"), F.lit("became_seller"))
        .when(F.col("is_end"), F.lit("section_end"))
        .otherwise(F.lit("no_match"))
    )
    return classified.where(
        ~F.col("kept") & F.col("text").rlike(DATE_AND_MONEY) & F.col("text").contains("R$")
    ).select("doc_id", "page_no", "line_no", "text", reason.alias("reason"))


def printed_total(text: Column) -> Column:
    """The amount printed after the last ``R$`` of a line, as decimal(18,2) (null if unreadable)."""
    after = F.substring_index(text, "R$", -1)
    amount = F.regexp_extract(after, "^" + WS + r"*(-?[\p{Nd}.,]+)", 1)
    return F.when(text.contains("R$"), parse_money(amount))


def report_total_reconciliation(classified: DataFrame) -> DataFrame:
    """Printed section totals against the sum of the sales extracted for each section.

    A section ends at its end line, so grouping the lines by ``section_no``
    (end lines before them) puts every section's kept sales and its closing
    line in one group: one aggregate, no join.
    """
    amount = parse_money(sale_fields_of(F.col("sale_parts"))[4])
    end_line = F.when(F.col("is_end"), F.struct("page_no", "line_no", "seller", printed_total(F.col("text")).alias("printed")))
    per_section = (
        classified.where(F.col("is_end") | F.col("kept"))
        .groupBy("doc_id", "section_no")
        .agg(
            F.max(end_line).alias("_end"),
            F.sum(F.when(F.col("kept"), amount)).alias("extracted"),
            F.count(F.when(F.col("kept"), 1)).alias("kept"),
        )
        .where(F.col("_end").isNotNull())
    )
    money = "decimal(18,2)"
    out = per_section.select(
        "doc_id",
        F.col("_end.page_no").alias("page_no"),
        F.col("_end.line_no").alias("line_no"),
        F.col("_end.seller").alias("seller"),
        F.col("_end.printed").alias("printed"),
        F.coalesce(F.col("extracted"), F.lit(0)).try_cast(money).alias("extracted"),
        F.col("kept").cast("bigint").alias("kept"),
    )
    return out.withColumn("diff", (F.col("printed") - F.col("extracted")).try_cast(money))


def preview_lines(pages: DataFrame, n: int = 35) -> DataFrame:
    """The first ``n`` raw lines of page one of every report, numbered from 0."""
    first = distinct_pages(pages.where(F.col("page_no") == 1)).where(
        F.col("text").isNotNull() & (F.col("text") != "")
    )
    return first.select(
        "doc_id", F.posexplode(F.slice(F.split(F.col("text"), "\n"), 1, n)).alias("line_idx", "text")
    ).select("doc_id", F.col("line_idx").cast("int"), "text")
