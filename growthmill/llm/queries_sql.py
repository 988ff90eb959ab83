"""DuckDB reference implementations of the corpus queries expressible in SQL, used by the tests."""

_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LINE_KEY_SQL = _ASCII_LOWER_SQL.format(
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)
_WORDS_SQL = (
    f"""regexp_extract_all({_ASCII_LOWER_SQL.format("coalesce(text, '')")}, """
    r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

DEDUPED_LINES = f"""
with split as (
    select doc_id, string_split(coalesce(text, ''), chr(10)) as parts from documents
), lines as (
    select doc_id, unnest(parts) as line, generate_subscripts(parts, 1) as position from split
), keyed as (
    select *, {_LINE_KEY_SQL} as key from lines
), shared as (
    select key, max(doc_id) as owner from keyed where length(key) >= 20
    group by key having count(distinct doc_id) >= 3
), judged as (
    select *, coalesce(owner <> doc_id, false) as dropped from keyed left join shared using (key)
)
select doc_id, count(*) as n_lines, count(*) filter (dropped) as n_dropped,
    sha256(coalesce(string_agg(line, chr(10) order by position) filter (not dropped), ''))
        as kept_sha256
from judged group by doc_id
"""

BENCHMARK_OVERLAP = f"""
with texts as (
    select doc_id, {_WORDS_SQL} as words from documents
), items as (
    select item_id, {_WORDS_SQL} as words from benchmark
), windows as (
    select item_id, least(len(words), 10) as width, unnest([
        array_to_string(words[i:i + 9], ' ') for i in range(1, greatest(len(words) - 9, 1) + 1)
    ]) as phrase
    from items where len(words) > 0
), runs as (
    select doc_id, unnest(range(1, len(words) - width + 2)) as start, unnest([
        array_to_string(words[i:i + width - 1], ' ') for i in range(1, len(words) - width + 2)
    ]) as phrase
    from texts, (select distinct width from windows)
), hit_words as (
    select doc_id, item_id::varchar as item, unnest(range(start, start + width)) as position
    from runs join windows using (phrase)
), hits as (
    select doc_id, count(distinct position) as n_hit, count(distinct item) as n_items,
        string_agg(distinct item, ',' order by item) as listed
    from hit_words group by doc_id
)
select doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(n_items, 0) as n_items,
    sha256(coalesce(listed, '')) as items_sha256, hits.n_hit is not null as contaminated
from texts left join hits using (doc_id)
"""

ARCHIVED_PAGES = """
with payloads as (
    select page_id, coalesce(html, '') as payload, sha1(payload) as hex,
        max(page_id) over (partition by payload) as response
    from pages
)
select page_id, strlen(payload) as payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(hex, i // 4 * 5 + 1, 5))::int >> (15 - i % 4 * 5)) & 31)
        ] for i in range(32)
    ], '') as payload_digest,
    if(page_id = response, 'response', 'revisit') as record_type,
    nullif(response, page_id) as refers_to
from payloads
"""

BENCHMARK_SEARCH = f"""
with occurrences as (
    select doc_id, unnest({_WORDS_SQL}) as term from documents
), counts as (
    select doc_id, term, count(*) as tf from occurrences group by all
), figures as (
    select *, count(*) over (partition by term) as df, sum(tf) over (partition by doc_id) as length,
        (select count(distinct doc_id) from counts) as n_documents, sum(tf) over () as n_terms
    from counts
), asked as (
    select distinct item_id, unnest({_WORDS_SQL}) as term from benchmark
), scores as (
    select item_id, doc_id, sum(
        floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::bigint
        * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * length * n_documents // n_terms)))
    )::bigint as score
    from figures join asked using (term) group by all
)
select item_id, (row_number() over (partition by item_id order by score desc, doc_id))::int as rank,
    doc_id, score
from scores where score > 0 qualify rank <= 10
"""
