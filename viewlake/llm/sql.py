"""DuckDB SQL reference implementations of the corpus queries that have exact results, used by the tests."""

import string

from viewlake.llm.queries import URL_RULES


def _ascii_lower(text: str) -> str:
    return f"translate(coalesce({text}, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _word_windows(table: str, width: str) -> str:
    """Build a subquery that explodes the table's ``words`` list into one row per sliding window, with its ``start``."""
    return f"""(select * exclude (words), array_to_string(words[start : start + {width} - 1], ' ') as phrase
        from (select *, unnest(range(1, len(words) - {width} + 2)) as start from {table} where len(words) > 0))"""


_SPACED_WORD = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

EXACT_COPIES = f"""
select doc_id, max(doc_id) over same as keep_id, count(*) over same as group_size, doc_id = keep_id as kept,
    sha256({_ascii_lower("text")}) as text_sha256
from documents window same as (partition by {_ascii_lower("text")})"""

URL_VERDICTS = f"""
select page_id, host, path, rule_host || rule_path as rule, coalesce(verdict, 'allow') as verdict
from (select page_id, {_ascii_lower("regexp_extract(url, '://([^/?#]*)', 1)")} as host,
    coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') as path from pages)
left join (values {", ".join(map(str, URL_RULES))}) rules(rule_host, rule_path, verdict)
    on ends_with('.' || host, '.' || rule_host) and starts_with(path, rule_path)
qualify row_number() over (partition by page_id order by length(rule_host || rule_path) desc) = 1"""

REPEATED_PASSAGES = f"""
with split as (select doc_id, regexp_extract_all(coalesce(text, ''), {_SPACED_WORD}) as words from documents),
covered as (select doc_id, unnest(range(start, start + 35)) as place
    from (from {_word_windows("split", "35")} qualify count(*) over (partition by phrase) > 1)),
kept as (select doc_id, count(*) as n_kept, string_agg(word, ' ' order by place) as kept_text
    from (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from split)
    anti join covered using (doc_id, place) group by doc_id)
select doc_id, len(words) as n_words, len(words) - coalesce(n_kept, 0) as n_removed,
    sha256(coalesce(kept_text, '')) as kept_sha256
from split left join kept using (doc_id)"""

BENCHMARK_OVERLAP = f"""
with split as (select doc_id, regexp_extract_all({_ascii_lower("text")}, {_ALPHANUMERIC_WORD}) as words from documents),
items as (select item_id::varchar as item_id, regexp_extract_all({_ascii_lower("text")}, {_ALPHANUMERIC_WORD}) as words,
    least(len(words), 13) as width from benchmark),
tried as (select *, unnest((select list(distinct width) from items where width > 0)) as width from split),
hits as (select doc_id, count(distinct place) as hit, list_sort(list(distinct item_id)) as ids
    from (select doc_id, item_id, unnest(range(own.start, own.start + own.width)) as place
        from {_word_windows("tried", "width")} own join {_word_windows("items", "width")} using (phrase)) group by doc_id)
select doc_id, len(words) as n_words, coalesce(hit, 0) as n_hit, coalesce(len(ids), 0) as n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) as items_sha256, n_hit > 0 and 20 * n_hit >= n_words as contaminated
from split left join hits using (doc_id)"""

NEAR_COPY_CLASSES = f"""
with recursive split as (select doc_id, regexp_extract_all({_ascii_lower("text")}, {_SPACED_WORD}) as words from documents),
shingles as (select *, count(*) over (partition by doc_id) as size
    from (select distinct doc_id, phrase from {_word_windows("split", "least(len(words), 5)")})),
links as (select a.doc_id, b.doc_id as other from shingles a join shingles b using (phrase)
    where a.doc_id != b.doc_id group by a.doc_id, b.doc_id, a.size, b.size
    having 5 * count(*) >= 4 * (a.size + b.size - count(*))),
reached as (select doc_id, doc_id as member from documents
    union select reached.doc_id, other from reached join links on member = links.doc_id)
select doc_id, min(member) as class_id, count(*) as class_size,
    (select count(*) from links where links.doc_id = reached.doc_id) as n_links
from reached group by doc_id"""
