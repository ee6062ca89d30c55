"""DuckDB reference queries for the tender jobs. They assume a UTC session time zone."""


def _optional_field_check_sql(
    json_col: str, field_name: str, *allowed_types: str
) -> str:
    return f"coalesce(json_type({json_col}, '$.{field_name}'), 'NULL') IN {('NULL', *allowed_types)}"


_JSON_NUMBER_TYPES = ("BIGINT", "UBIGINT", "DOUBLE")

_VALIDATION_CTES = f"""
tenders AS (SELECT DISTINCT ON (tender_id) * EXCLUDE (raw_mail) FROM tender_mails), parsed AS (
    SELECT *, CASE WHEN json_valid(extraction_json) THEN extraction_json END AS doc,
           json_extract(doc, '$.items[*]') AS entries
    FROM tenders
), screened AS (
    SELECT *, list_position(list_transform(entries, lambda item: coalesce(
        json_type(item, '$.raw_mention') = 'VARCHAR' AND json_type(item, '$.unit') = 'VARCHAR'
        AND json_type(item, '$.normalized_name') = 'VARCHAR'
        AND json_type(item, '$.context_span') = 'VARCHAR'
        AND json_type(item, '$.qty') IN {_JSON_NUMBER_TYPES} AND try_cast(item ->> '$.qty' AS DOUBLE) >= 0
        AND {_optional_field_check_sql("item", "packaging", "VARCHAR")} AND {_optional_field_check_sql("item", "notes", "VARCHAR")}
        AND {_optional_field_check_sql("item", "standards", "ARRAY")} AND {_optional_field_check_sql("item", "price", *_JSON_NUMBER_TYPES)}
        AND list_has_all(['VARCHAR'], json_type(item, '$.standards[*]'))
        AND coalesce(try_cast(item ->> '$.price' AS DOUBLE), 0) >= 0, false)), false)::INT - 1
        AS first_bad_item
    FROM parsed
), verdicts AS (
    SELECT *, CASE WHEN extraction_json IS NULL THEN 'missing'
                   WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                   WHEN len(entries) = 0 THEN 'no_items'
                   WHEN first_bad_item IS NOT NULL THEN 'bad_item'
                   WHEN NOT {_optional_field_check_sql("doc", "source_language", "VARCHAR")} THEN 'bad_language'
              END AS reason
    FROM screened
)
"""

REPLY_VALIDATION_SQL = f"""
WITH {_VALIDATION_CTES} SELECT tender_id, reason IS NULL AS is_valid, reason, first_bad_item FROM verdicts
"""

_ITEMS_CTES = f"""
{_VALIDATION_CTES}, listed AS (
    SELECT tender_id, (generate_subscripts(entries, 1) - 1)::INT AS item_idx,
           unnest(entries) AS item
    FROM verdicts WHERE reason IS NULL
), items AS (
    SELECT tender_id, item_idx, item ->> '$.raw_mention' AS raw_mention,
           item ->> '$.normalized_name' AS normalized_name, (item ->> '$.qty')::DOUBLE AS qty,
           item ->> '$.unit' AS unit, (item ->> '$.price')::DOUBLE AS price,
           item ->> '$.context_span' AS context_span,
           coalesce(nullif(normalized_name, ''), raw_mention) AS search_text
    FROM listed
)
"""

MONTHLY_F1_SQL = f"""
WITH {_ITEMS_CTES}, predicted AS (
    SELECT tender_id, lower(normalized_name) AS name, lower(unit) AS unit, qty, count(*) AS n
    FROM items GROUP BY ALL
), golden AS (
    SELECT tender_id, lower(label.normalized_name) AS name, lower(label.unit) AS unit,
           label.qty AS qty, count(*) AS n
    FROM (SELECT tender_id, unnest(reviewed_items) AS label FROM tenders) GROUP BY ALL
), common AS (
    SELECT tender_id, sum(least(p.n, g.n)) AS n
    FROM predicted p JOIN golden g USING (tender_id, name, unit, qty) GROUP BY tender_id
)
SELECT strftime(received_at, '%Y-%m') AS received_month, count(*) AS tender_count,
       sum(if(reason IS NULL, len(entries), 0))::BIGINT AS predicted_items,
       sum(len(reviewed_items))::BIGINT AS golden_items,
       coalesce(sum(n), 0)::BIGINT AS matched_items,
       matched_items / nullif(predicted_items, 0) AS item_precision,
       matched_items / nullif(golden_items, 0) AS item_recall,
       2 * matched_items / nullif(predicted_items + golden_items, 0) AS f1
FROM verdicts LEFT JOIN common USING (tender_id)
WHERE reviewed_items IS NOT NULL GROUP BY received_month
"""

_TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"

_CANDIDATES_CTES = f"""
{_ITEMS_CTES}, texts AS (SELECT DISTINCT search_text FROM items), names AS (
    SELECT sku, regexp_extract_all(lower(product_name), '{_TOKEN_PATTERN}') AS tokens
    FROM product_catalog WHERE sku <> '' AND len(tokens) > 0
), postings AS (
    SELECT sku, token, length, count(*) AS f, count(*) OVER (PARTITION BY token) AS n
    FROM (SELECT sku, len(tokens) AS length, unnest(tokens) AS token FROM names)
    GROUP BY sku, token, length
), weights AS (
    SELECT sku, token, ln(1 + ((SELECT count(*) FROM names) - n + 0.5) / (n + 0.5)) * 2.2 * f
           / (f + 1.2 * (0.25 + 0.75 * length / (SELECT avg(len(tokens)) FROM names))) AS weight
    FROM postings
), asked AS (
    SELECT DISTINCT search_text, unnest(regexp_extract_all(lower(search_text), '{_TOKEN_PATTERN}')) AS token
    FROM texts
), lexical AS (
    SELECT search_text, sku, sum(weight) AS bm25,
           (row_number() OVER (PARTITION BY search_text ORDER BY round(bm25, 6) DESC, sku))::INT
               AS candidate_rank
    FROM asked JOIN weights USING (token) GROUP BY search_text, sku QUALIFY candidate_rank <= 10
)
"""

LEXICAL_CANDIDATES_SQL = f"""
WITH {_CANDIDATES_CTES}
SELECT tender_id, item_idx, candidate_rank, sku, bm25 FROM items JOIN lexical USING (search_text)
"""


def _trigrams_sql(key_col: str, text_col: str, table: str) -> str:
    return f"""
    SELECT {key_col}, len(grams) AS size, unnest(grams) AS gram FROM (
        SELECT {key_col}, list_distinct(list_transform(
            range(1, length(lower({text_col})) - 1), lambda i: substr(lower({text_col}), i, 3))) AS grams
        FROM {table})
    """


FUSED_CANDIDATES_SQL = f"""
WITH {_CANDIDATES_CTES}, nearby AS (
    SELECT search_text, sku, (row_number() OVER (
        PARTITION BY search_text ORDER BY round(count(*) / sqrt(t.size * p.size), 6) DESC, sku
    ))::INT AS vector_rank
    FROM ({_trigrams_sql("search_text", "search_text", "texts")}) t
    JOIN ({_trigrams_sql("sku", "product_name", "product_catalog")}) p USING (gram)
    GROUP BY search_text, sku, t.size, p.size QUALIFY vector_rank <= 10
), fused AS (
    SELECT search_text, sku, candidate_rank AS lexical_rank, vector_rank,
           coalesce(1 / (60 + lexical_rank), 0) + coalesce(1 / (60 + vector_rank), 0) AS fused_score
    FROM lexical FULL JOIN nearby USING (search_text, sku)
)
SELECT tender_id, item_idx, (row_number() OVER (
           PARTITION BY tender_id, item_idx ORDER BY round(fused_score, 9) DESC, sku
       ))::INT AS candidate_rank, sku, lexical_rank, vector_rank, fused_score
FROM items JOIN fused USING (search_text) QUALIFY candidate_rank <= 10
"""

_SCORED_CTES = f"""
{_CANDIDATES_CTES}, scored AS (
    SELECT i.*, candidate_rank, sku, product_name, active, pricebook_entries,
           c.unit AS product_unit, if(sku IS NULL, NULL, (
               6 * (normalized_name <> ''
                    AND contains(lower(product_name), lower(normalized_name)))::INT
               + 2 * regexp_matches(lower(product_name), 'en 10060|iso|din')::INT
               + 2 * (i.unit <> '')::INT) / 10) AS score,
           (row_number() OVER item)::INT AS option_no,
           coalesce(first_value(score) OVER item, 0) AS confidence
    FROM items i LEFT JOIN lexical USING (search_text) LEFT JOIN product_catalog c USING (sku)
    WINDOW item AS (PARTITION BY tender_id, item_idx ORDER BY score DESC, candidate_rank)
), decisions AS (FROM scored WHERE option_no = 1)
"""

# Covers the job's output except for the rationale text.
CHOSEN_PRODUCTS_SQL = f"""
WITH {_SCORED_CTES}
SELECT tender_id, item_idx, sku AS candidate_sku, product_name AS candidate_name, confidence
FROM decisions
"""

ELIGIBLE_CHOICES_SQL = f"""
WITH {_SCORED_CTES}, judged AS (
    SELECT s.*, active AND (unit = '' OR lower(unit) = lower(product_unit)) AND len(list_filter(
        pricebook_entries,
        lambda entry: entry.list_price IS NOT NULL AND entry.pricebook_id = t.pricebook_id)) > 0
        AS eligible
    FROM scored s JOIN tenders t USING (tender_id)
)
SELECT tender_id, item_idx, (count(*) FILTER (eligible))::INT AS eligible_count,
       arg_min(sku, option_no) FILTER (eligible) AS candidate_sku,
       coalesce(max(score) FILTER (eligible), 0) AS confidence
FROM judged GROUP BY ALL
"""

LOW_CONFIDENCE_OPTIONS_SQL = f"""
WITH {_SCORED_CTES}
SELECT tender_id, item_idx, if(sku IS NULL, 0, option_no) AS option_no, raw_mention, context_span,
       confidence, sku, product_name, score
FROM scored WHERE confidence < 0.7 AND option_no <= 3
"""

CONFIDENCE_HISTOGRAM_SQL = f"""
WITH {_SCORED_CTES}
SELECT strftime(received_at, '%Y-%m') AS received_month,
       round(confidence * 100)::INT AS confidence_pct, count(*) AS item_count,
       item_count / sum(item_count) OVER (PARTITION BY received_month) AS item_share
FROM decisions JOIN tenders USING (tender_id) GROUP BY received_month, confidence_pct
"""

_LINES_CTES = f"""
{_SCORED_CTES}, lines AS (
    SELECT *, (row_number() OVER (PARTITION BY tender_id ORDER BY item_idx))::INT AS line_no
    FROM decisions WHERE sku IS NOT NULL
)
"""

QUOTE_LINES_SQL = f"""
WITH {_LINES_CTES}
SELECT tender_id, coalesce(line_no, 0) AS line_no, customer_id,
       coalesce(currency, 'EUR') AS currency, sku, product_name AS name, qty, unit, price,
       confidence
FROM verdicts LEFT JOIN lines USING (tender_id) WHERE reason IS NULL
"""

# Covers the job's output except for the request bodies, whose JSON formatting is unspecified.
COMPOSITE_REQUESTS_SQL = rf"""
WITH {_LINES_CTES}, ready AS (
    FROM verdicts WHERE reason IS NULL
    AND opportunity_name <> '' AND stage_name <> '' AND close_date <> '' AND pricebook_id <> ''
), requests(tender_id, request_no, method, url, reference_id, quantity) AS (
    SELECT tender_id, 0, 'POST', 'sobjects/Opportunity', 'refOpp', NULL::DOUBLE FROM ready
    UNION ALL
    SELECT tender_id, 2 * line_no - 1, 'GET',
           'query?q=SELECT+Id+FROM+PricebookEntry+WHERE+Product2.ExternalId__c='''
           || regexp_replace(sku, '[''\\]', '\\\0', 'g') || '''+AND+Pricebook2Id='''
           || regexp_replace(pricebook_id, '[''\\]', '\\\0', 'g') || '''+LIMIT+1',
           'refPbe' || item_idx, NULL
    FROM ready JOIN lines USING (tender_id)
    UNION ALL
    SELECT tender_id, 2 * line_no, 'POST', 'sobjects/OpportunityLineItem', 'refLine' || item_idx,
           qty
    FROM ready JOIN lines USING (tender_id)
)
SELECT * REPLACE ('/services/data/v59.0/' || url AS url) FROM requests
"""

_REVIEWED_CTES = f"""
{_SCORED_CTES}, reviewed AS (
    SELECT d.*, list_filter(reviewed_items, lambda line:
               contains(line.source_line, nullif(raw_mention, '')))[1] AS review,
           nullif(review['sku'], '') AS truth
    FROM decisions d JOIN tenders USING (tender_id)
)
"""

ACCURACY_BY_CONFIDENCE_SQL = f"""
WITH {_REVIEWED_CTES}, judged AS (
    SELECT round(confidence * 100)::INT AS confidence_pct,
           CASE WHEN truth IS NOT DISTINCT FROM r.sku THEN 'right' WHEN truth IS NULL THEN 'false'
                WHEN l.sku IS NULL THEN 'recall' ELSE 'ranking' END AS outcome
    FROM reviewed r LEFT JOIN lexical l ON l.search_text = r.search_text AND l.sku = truth
    WHERE review IS NOT NULL
)
SELECT confidence_pct, count(*) AS labelled_items,
       count(*) FILTER (outcome = 'right') AS right_items,
       count(*) FILTER (outcome = 'false') AS false_matches,
       count(*) FILTER (outcome = 'recall') AS recall_misses,
       count(*) FILTER (outcome = 'ranking') AS ranking_misses,
       sum(labelled_items) OVER above / sum(labelled_items) OVER () AS accepted_share,
       sum(right_items) OVER above / sum(labelled_items) OVER above AS accepted_accuracy
FROM judged GROUP BY confidence_pct WINDOW above AS (ORDER BY confidence_pct DESC)
"""

# Covers the job's output except for the payloads.
REVIEW_OUTCOMES_SQL = f"""
WITH {_REVIEWED_CTES}, settled AS (
    SELECT *, CASE WHEN confidence >= 0.7 THEN 'auto' WHEN review IS NULL THEN 'pending'
                   WHEN truth IS NULL THEN 'rejected'
                   WHEN truth NOT IN (SELECT sku FROM product_catalog) THEN 'pending'
                   WHEN truth = sku THEN 'approved' ELSE 'corrected' END AS state
    FROM reviewed
)
SELECT tender_id, list(state ORDER BY item_idx) AS review_states,
       list_filter(list(if(state IN ('rejected', 'corrected'), truth, sku) ORDER BY item_idx),
                   lambda final: final IS NOT NULL) AS skus
FROM settled GROUP BY tender_id
"""
