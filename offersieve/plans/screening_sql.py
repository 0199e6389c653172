"""Reference SQL (DuckDB dialect) for the screening queries.

Each constant is one self-contained statement over the input tables,
registered as views under their own names. The statements restate what the
Spark jobs compute in plain SQL, independently of the DataFrame code, so
tests can compare the two on the same tables.
"""

from __future__ import annotations

# Unicode White_Space characters, as in the Spark expressions.
_WS_CODES = [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_WS_CHARS = " || ".join(f"chr({c})" for c in _WS_CODES)
_WS_CLASS = "[" + "".join(f"\\x{{{c:04x}}}" for c in _WS_CODES) + "]"


def _trim(x: str) -> str:
    return f"trim({x}, {_WS_CHARS})"


def _whole(x: str) -> str:
    d = f"try_cast({_trim(x)} AS DECIMAL(38,10))"
    return f"(CASE WHEN {d} = floor({d}) THEN try_cast({d} AS BIGINT) END)"


def _norm(x: str) -> str:
    return f"regexp_replace({_trim(f'lower({x})')}, '{_WS_CLASS}+', ' ', 'g')"


def _price(x: str) -> str:
    unmarked = f"regexp_replace(replace({x}, chr(8207), ''), chr(160) || chr(8362) || '$', '')"
    text = f"replace({_trim(unmarked)}, ',', '.')"
    return f"try_cast(round(try_cast({text} AS DECIMAL(38,10)), 4) AS DECIMAL(18,4))"


def _blank(x: str) -> str:
    return f"({x} IS NULL OR {_trim(x)} = '')"


_HEBREW = "coalesce(unicode({d}) BETWEEN 1488 AND 1514, false)"

_FILES = """
files AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY offer_id) AS rn FROM offer_files) WHERE rn = 1
),
aliases AS (
  SELECT DISTINCT {alias_name} AS name, lower(target) AS target FROM header_aliases
),
hdr AS (
  SELECT f.offer_id, r.col_no::INT AS col_no, f.headers[r.col_no] AS header,
         {header_name} AS name
  FROM files f, range(1, len(f.headers) + 1) AS r(col_no)
),
matched AS (
  SELECT h.*, coalesce(a.target,
      CASE WHEN h.name IN ('barcode', 'description', 'price', 'qty', 'brand') THEN h.name END) AS field
  FROM hdr h LEFT JOIN aliases a ON a.name = h.name
),
first_role AS (
  SELECT *, CASE WHEN field IS NOT NULL
                  AND row_number() OVER (PARTITION BY offer_id, field ORDER BY col_no) = 1
             THEN field ELSE 'extra' END AS role1
  FROM matched
),
header_roles AS (
  SELECT offer_id, col_no, header, name,
         CASE WHEN role1 = 'extra' AND name IS NOT NULL
                   AND row_number() OVER (PARTITION BY offer_id, role1, name ORDER BY col_no) > 1
              THEN 'ignored' ELSE role1 END AS role
  FROM first_role
),
layouts AS (
  SELECT f.offer_id, f.supplier_id, f.file_name, f.received_at,
         coalesce(f.brand_mode, 'first_token') AS brand_mode, len(f.headers)::INT AS n_columns,
         min(r.col_no) FILTER (WHERE r.role = 'barcode') AS barcode_pos,
         min(r.col_no) FILTER (WHERE r.role = 'description') AS description_pos,
         min(r.col_no) FILTER (WHERE r.role = 'price') AS price_pos,
         min(r.col_no) FILTER (WHERE r.role = 'qty') AS qty_pos,
         min(r.col_no) FILTER (WHERE r.role = 'brand') AS brand_pos,
         coalesce(list({{'col_no': r.col_no, 'name': r.name}} ORDER BY r.col_no)
                  FILTER (WHERE r.role = 'extra' AND r.name IS NOT NULL), []) AS extras
  FROM files f LEFT JOIN header_roles r ON r.offer_id = f.offer_id
  GROUP BY ALL
)""".format(alias_name=_norm("alias"), header_name=_norm("f.headers[r.col_no]"))

_LATEST_LINES = """
dl AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY offer_id, row_no ORDER BY loaded_at DESC) AS rn,
           min(loaded_at) OVER (PARTITION BY offer_id, row_no) AS first_loaded_at
    FROM offer_lines) WHERE rn = 1
)"""

_TYPED_LINES = """
cells AS (
  SELECT l.offer_id, l.row_no, l.supplier_id, y.supplier_id AS file_supplier_id, y.received_at,
         l.loaded_at, l.first_loaded_at, y.brand_mode, y.n_columns, len(l.cells) AS n_cells,
         l.cells[y.barcode_pos] AS barcode_cell, l.cells[y.description_pos] AS description,
         l.cells[y.price_pos] AS price_cell, l.cells[y.qty_pos] AS qty_cell,
         l.cells[y.brand_pos] AS brand_cell, y.brand_pos IS NOT NULL AS has_brand,
         y.qty_pos IS NOT NULL AS has_qty,
         map_from_entries(list_transform(y.extras, lambda e: {{'k': e.name, 'v': l.cells[e.col_no]}})) AS extras
  FROM dl l JOIN layouts y ON y.offer_id = l.offer_id
),
typed AS (
  SELECT offer_id, row_no, supplier_id, file_supplier_id, received_at, loaded_at, first_loaded_at,
         n_cells, n_columns, barcode_cell, price_cell, qty_cell, description, has_qty, extras,
         {barcode} AS barcode,
         {price} AS price,
         CASE WHEN {qty} <> -1 THEN {qty} END AS qty,
         coalesce(suffix({qty_trim}, '+'), false) AS qty_plus,
         {hebrew} AS hebrew,
         CASE WHEN has_brand THEN nullif({brand_cell}, '')
              WHEN brand_mode = 'dash' THEN nullif({dash}, '')
              ELSE nullif(lower(regexp_extract(description, '[^{ws}]+', 0)), '') END AS brand
  FROM cells
)""".format(
    barcode=_whole("barcode_cell"),
    price=_price("price_cell"),
    qty=_whole(f"trim({_trim('qty_cell')}, '+')"),
    qty_trim=_trim("qty_cell"),
    hebrew=_HEBREW.format(d=_trim("description")),
    brand_cell=_trim("lower(brand_cell)"),
    dash=_trim(
        "lower(CASE WHEN " + _HEBREW.format(d=_trim("description"))
        + " THEN string_split(description, '-')[-1] ELSE string_split(description, '-')[1] END)"
    ),
    ws=_WS_CLASS[1:-1],
)

_LINES = _LATEST_LINES + "," + _TYPED_LINES

_CLEAN = """
deny AS (
  SELECT DISTINCT nullif({brand}, '') AS brand FROM brand_restrictions WHERE nullif({brand}, '') IS NOT NULL
),
flagged AS (
  SELECT t.*, coalesce(t.brand IN (SELECT brand FROM deny), false) AS denied,
         (NOT t.has_qty OR t.qty IS NULL OR t.qty >= 20) AS stocked
  FROM typed t WHERE t.barcode IS NOT NULL AND t.barcode <> 0
),
flags AS (SELECT *, NOT denied AND stocked AS kept FROM flagged),
groups AS (
  SELECT offer_id, barcode, CASE WHEN NOT has_qty THEN row_no END AS line_key,
         bool_or(has_qty) AS has_qty, max(file_supplier_id) AS supplier_id,
         count(*) FILTER (WHERE kept) AS n_kept,
         min(row_no) FILTER (WHERE kept) AS first_row_no,
         arg_min(description, row_no) FILTER (WHERE kept AND description IS NOT NULL) AS description,
         sum(qty) FILTER (WHERE kept)::BIGINT AS qty,
         coalesce(bool_or(qty_plus) FILTER (WHERE kept), false) AS qty_plus,
         min(price) FILTER (WHERE kept) AS price,
         arg_min(extras, row_no) FILTER (WHERE kept) AS extras
  FROM flags GROUP BY ALL
),
clean AS (SELECT * FROM groups WHERE n_kept > 0),
first_description AS (
  SELECT offer_id, barcode,
         arg_min(description, row_no) FILTER (WHERE description IS NOT NULL) AS all_description
  FROM flags GROUP BY offer_id, barcode
)""".format(brand=_trim("lower(brand)"))

_LISTINGS = """
catalog AS (
  SELECT {barcode} AS barcode, nullif({listing}, '') AS listing_id, sku, prohibited
  FROM catalog_entries
),
catalog_pairs AS (SELECT * FROM catalog WHERE barcode IS NOT NULL AND barcode <> 0),
missing AS (
  SELECT DISTINCT c.barcode FROM clean c
  WHERE NOT EXISTS (SELECT 1 FROM catalog_pairs p WHERE p.barcode = c.barcode)
),
lookup_codes AS (
  SELECT DISTINCT {lookup_listing} AS listing_id, {code} AS barcode
  FROM code_lookups, unnest(string_split(coalesce(ean_codes, upc_codes), ',')) AS u(code)
),
lookup_pairs AS (
  SELECT * FROM lookup_codes
  WHERE barcode IS NOT NULL AND barcode <> 0 AND barcode IN (SELECT barcode FROM missing)
),
merged_pairs AS (
  SELECT barcode, listing_id,
         CASE WHEN bool_or(in_catalog) THEN 'catalog' ELSE 'lookup' END AS source,
         CASE WHEN bool_or(prohibited = 1) THEN 1 ELSE min(prohibited) END AS prohibited,
         min(sku) AS sku
  FROM (SELECT barcode, listing_id, sku, prohibited, true AS in_catalog FROM catalog_pairs
        UNION ALL
        SELECT barcode, listing_id, NULL, NULL, false FROM lookup_pairs)
  GROUP BY barcode, listing_id
),
listings AS (SELECT * FROM merged_pairs WHERE prohibited IS DISTINCT FROM 1)""".format(
    barcode=_whole("barcode"),
    listing=_trim("listing_id"),
    lookup_listing=_trim("listing_id"),
    code=_whole("code"),
)


def _fix_nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


_MARKET = """
market_rows AS (
  SELECT {listing} AS listing_id, rank_now, rank_30d, captured_at,
         least({now}, {d30}, {d90}) AS bb, {fee} AS fba_fee
  FROM market_stats
),
market AS (
  SELECT listing_id, rank_now, rank_30d,
         try_cast(round(try_cast(bb AS DECIMAL(38,10)), 4) AS DECIMAL(18,4)) AS buy_box,
         try_cast(round(try_cast(fba_fee AS DECIMAL(38,10)), 4) AS DECIMAL(18,4)) AS fee,
         captured_at
  FROM market_rows
  WHERE rank_now < 250000 AND rank_30d < 250000 AND bb IS NOT NULL AND fba_fee IS NOT NULL
)""".format(
    listing=_trim("listing_id"),
    now=_fix_nan("buy_box_now"),
    d30=_fix_nan("buy_box_30d"),
    d90=_fix_nan("buy_box_90d"),
    fee=_fix_nan("fba_fee"),
)

_REPORT = """
report AS (
  SELECT c.offer_id, c.first_row_no, c.barcode, p.listing_id,
         coalesce(p.sku, d.all_description) AS description,
         CASE WHEN c.has_qty THEN c.qty::VARCHAR || CASE WHEN c.qty_plus THEN '+' ELSE '' END END AS qty,
         c.price, m.fee, m.buy_box,
         NULL::DECIMAL(18,4) AS target, NULL::DECIMAL(18,4) AS cost, c.extras
  FROM clean c
  JOIN listings p ON p.barcode = c.barcode AND p.listing_id IS NOT NULL
  JOIN market m ON m.listing_id = p.listing_id
  LEFT JOIN first_description d ON d.offer_id = c.offer_id AND d.barcode = c.barcode
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n"


NORMALIZE_HEADERS_SQL = _with(_FILES) + "SELECT offer_id, col_no, header, name, role FROM header_roles"

REGISTER_OFFER_FILES_SQL = _with(_FILES) + """
SELECT y.offer_id, y.supplier_id, y.file_name, y.received_at, y.brand_mode, y.n_columns,
       y.barcode_pos IS NOT NULL AS has_barcode, y.description_pos IS NOT NULL AS has_description,
       y.price_pos IS NOT NULL AS has_price, y.qty_pos IS NOT NULL AS has_qty,
       y.brand_pos IS NOT NULL AS has_brand,
       (SELECT count(DISTINCT l.row_no) FROM offer_lines l WHERE l.offer_id = y.offer_id) AS n_lines,
       y.barcode_pos IS NOT NULL AND y.description_pos IS NOT NULL AND y.price_pos IS NOT NULL AS usable
FROM layouts y"""

TYPED_OFFER_LINES_SQL = _with(_FILES, _LINES) + """
SELECT offer_id, row_no, supplier_id, barcode, description, price, qty, qty_plus, has_qty, brand, extras
FROM typed"""

LINE_BRANDS_SQL = _with(_FILES, _LINES) + "SELECT offer_id, row_no, brand, hebrew FROM typed"

UNREGISTERED_LINES_SQL = """
SELECT l.* FROM offer_lines l
WHERE NOT EXISTS (SELECT 1 FROM offer_files f WHERE f.offer_id = l.offer_id)"""

TYPED_CATALOG_SQL = _with(_LISTINGS.split("catalog_pairs AS")[0].rstrip().rstrip(",")) + """
SELECT barcode, listing_id, sku, prohibited FROM catalog"""

DENY_LIST_SQL = """
SELECT DISTINCT nullif({b}, '') AS brand FROM brand_restrictions WHERE nullif({b}, '') IS NOT NULL""".format(
    b=_trim("lower(brand)")
)

LOOKUP_PAIRS_SQL = """
SELECT DISTINCT {listing} AS listing_id, {code} AS barcode
FROM code_lookups, unnest(string_split(coalesce(ean_codes, upc_codes), ',')) AS u(code)
WHERE {code} IS NOT NULL AND {code} <> 0""".format(listing=_trim("listing_id"), code=_whole("code"))

CLEAN_OFFERS_SQL = _with(_FILES, _LINES, _CLEAN) + """
SELECT offer_id, first_row_no, barcode, description, qty, qty_plus, price, has_qty, extras FROM clean"""

SELLABLE_LISTINGS_SQL = _with(_FILES, _LINES, _CLEAN, _LISTINGS) + """
SELECT barcode, listing_id, source, sku FROM listings"""

KEPT_MARKET_ROWS_SQL = _with(_MARKET) + """
SELECT listing_id, rank_now, rank_30d, buy_box, fee, captured_at FROM market"""

SCREENING_REPORT_SQL = _with(_FILES, _LINES, _CLEAN, _LISTINGS, _MARKET, _REPORT) + "SELECT * FROM report"

CATALOG_ONLY_REPORT_SQL = (
    _with(
        _FILES,
        _LINES,
        _CLEAN,
        _LISTINGS.replace("WHERE barcode IS NOT NULL AND barcode <> 0 AND barcode IN", "WHERE false AND barcode IN"),
        _MARKET,
        _REPORT,
    )
    + "SELECT * FROM report"
)

DUPLICATE_BARCODES_SQL = _with(_FILES, _LINES, _CLEAN) + """
SELECT offer_id, count(*) AS n_lines, count(DISTINCT barcode) AS n_barcodes,
       (SELECT count(*) FROM (SELECT barcode FROM flags g WHERE g.offer_id = f.offer_id AND g.kept
                              GROUP BY barcode HAVING count(*) >= 2)) AS n_repeated,
       bool_or(has_qty) AS has_qty
FROM flags f WHERE kept GROUP BY offer_id"""

OFFER_QUALITY_SQL = _with(_FILES, _LINES) + """
SELECT f.offer_id,
       count(t.row_no) FILTER (WHERE t.n_cells < t.n_columns) AS short_rows,
       count(t.row_no) FILTER (WHERE NOT {bb} AND (t.barcode IS NULL OR t.barcode = 0)) AS bad_barcode,
       count(t.row_no) FILTER (WHERE {bb}) AS blank_barcode,
       count(t.row_no) FILTER (WHERE NOT {pb} AND t.price IS NULL) AS bad_price,
       count(t.row_no) FILTER (WHERE {pb}) AS blank_price,
       count(t.row_no) FILTER (WHERE t.has_qty AND t.qty IS NULL) AS unknown_qty,
       count(t.row_no) FILTER (WHERE {db}) AS null_description,
       count(t.row_no) FILTER (WHERE length(t.description) > 500) AS long_description
FROM files f LEFT JOIN typed t ON t.offer_id = f.offer_id
GROUP BY f.offer_id""".format(
    bb=_blank("t.barcode_cell"), pb=_blank("t.price_cell"), db=_blank("t.description")
)

BAD_BARCODE_TEXTS_SQL = _with(_FILES, _LINES) + """
SELECT {v} AS value, count(*) AS n_lines, count(DISTINCT offer_id) AS n_offers
FROM typed WHERE barcode_cell IS NOT NULL AND (barcode IS NULL OR barcode = 0)
GROUP BY 1""".format(v=_trim("barcode_cell"))

BAD_PRICE_TEXTS_SQL = _with(_FILES, _LINES) + """
SELECT {v} AS value, count(*) AS n_lines, count(DISTINCT offer_id) AS n_offers
FROM typed WHERE NOT {pb} AND price IS NULL
GROUP BY 1""".format(v=_trim("price_cell"), pb=_blank("price_cell"))

LATE_LINES_SQL = _with(_FILES, _LINES) + """
SELECT offer_id, count(*) AS n_late,
       max(floor((epoch_us(first_loaded_at) - epoch_us(received_at)) / 3600000000))::BIGINT AS max_delay_hours
FROM typed
WHERE epoch_us(first_loaded_at) - epoch_us(received_at) > 24 * 3600000000
GROUP BY offer_id"""

REPEATED_LINES_SQL = """
WITH same AS (
  SELECT offer_id, row_no, supplier_id, cells, loaded_at, count(*) AS n_same
  FROM offer_lines GROUP BY ALL
), per_line AS (
  SELECT offer_id, row_no, sum(n_same) AS n_rows, sum(n_same) - count(*) AS exact,
         count(DISTINCT loaded_at) - 1 AS redelivered
  FROM same GROUP BY offer_id, row_no
)
SELECT offer_id, sum(exact)::BIGINT AS exact_copies, sum(redelivered)::BIGINT AS redelivered,
       count(*) AS lines_affected
FROM per_line WHERE n_rows > 1 GROUP BY offer_id"""

BARCODE_SUPPLIERS_SQL = _with(_FILES, _LINES, _CLEAN) + """
SELECT barcode, count(DISTINCT supplier_id) AS n_suppliers, count(DISTINCT offer_id) AS n_offers,
       sum(qty)::BIGINT AS known_stock, bool_or(qty_plus) AS any_plus
FROM clean GROUP BY barcode"""

BRAND_SUMMARY_SQL = _with(_FILES, _LINES, _CLEAN) + """
SELECT brand, count(DISTINCT offer_id) AS n_offers, count(DISTINCT file_supplier_id) AS n_suppliers,
       count(DISTINCT barcode) AS n_barcodes, sum(qty)::BIGINT AS known_stock
FROM flags WHERE kept GROUP BY brand"""

RESTRICTED_EXPOSURE_SQL = _with(_FILES, _LINES, _CLEAN) + """
SELECT brand, count(*) AS n_lines, count(DISTINCT offer_id) AS n_offers,
       count(DISTINCT file_supplier_id) AS n_suppliers
FROM flags WHERE denied GROUP BY brand"""

LATEST_FILES_SQL = """
WITH files AS (SELECT DISTINCT * FROM offer_files)
SELECT supplier_id, arg_max(offer_id, (received_at, offer_id)) AS offer_id,
       max(received_at) AS received_at,
       arg_max(file_name, (received_at, offer_id)) AS file_name, count(DISTINCT offer_id) AS n_files
FROM files GROUP BY supplier_id"""

STALE_LISTINGS_SQL = _with(
    _LISTINGS.split("missing AS")[0].rstrip().rstrip(",")
) + """
, sellable AS (
  SELECT barcode, listing_id FROM catalog_pairs GROUP BY barcode, listing_id
  HAVING NOT coalesce(bool_or(prohibited = 1), false)
)
SELECT listing_id, count(DISTINCT barcode) AS n_barcodes FROM sellable
WHERE listing_id IS NOT NULL
  AND listing_id NOT IN (SELECT {m} FROM market_stats WHERE listing_id IS NOT NULL)
GROUP BY listing_id""".format(m=_trim("listing_id"))

REPORT_BY_OFFER_SQL = _with(_FILES, _LINES, _CLEAN, _LISTINGS, _MARKET, _REPORT) + """
SELECT offer_id, count(*) AS n_rows, count(DISTINCT barcode) AS n_barcodes,
       count(DISTINCT listing_id) AS n_listings, count(*) FILTER (WHERE price IS NULL) AS no_price,
       min(buy_box) AS min_buy_box, max(buy_box) AS max_buy_box,
       quantile_disc(buy_box, 0.5) AS median_buy_box
FROM report GROUP BY offer_id"""

OFFER_FUNNEL_SQL = _with(_FILES, _LINES, _CLEAN, _LISTINGS, _MARKET, _REPORT) + """
SELECT f.offer_id,
  (SELECT count(*) FROM offer_lines x WHERE x.offer_id = f.offer_id) AS raw_rows,
  (SELECT count(*) FROM typed x WHERE x.offer_id = f.offer_id) AS lines,
  (SELECT count(*) FROM flags x WHERE x.offer_id = f.offer_id) AS with_barcode,
  (SELECT count(*) FROM flags x WHERE x.offer_id = f.offer_id AND NOT x.denied) AS after_brand,
  (SELECT count(*) FROM flags x WHERE x.offer_id = f.offer_id AND x.kept) AS after_stock,
  (SELECT count(*) FROM clean x WHERE x.offer_id = f.offer_id) AS merged,
  (SELECT count(DISTINCT x.barcode) FROM clean x WHERE x.offer_id = f.offer_id
     AND x.barcode IN (SELECT barcode FROM missing)) AS missing,
  (SELECT count(*) FROM report x WHERE x.offer_id = f.offer_id) AS report_rows
FROM files f"""

UNMAPPED_HEADERS_SQL = _with(_FILES) + """
SELECT r.name, count(DISTINCT r.offer_id) AS n_files, count(DISTINCT f.supplier_id) AS n_suppliers,
       min(r.header) AS example_header
FROM header_roles r JOIN files f ON f.offer_id = r.offer_id
WHERE r.role IN ('extra', 'ignored')
GROUP BY r.name"""

TOP_BARCODES_SQL = _with(_FILES, _LINES, _CLEAN) + """
, counts AS (
  SELECT barcode, count(DISTINCT supplier_id) AS n_suppliers, count(DISTINCT offer_id) AS n_offers
  FROM clean GROUP BY barcode
)
SELECT row_number() OVER (ORDER BY n_suppliers DESC, n_offers DESC, barcode)::INT AS rank_no,
       barcode, n_suppliers, n_offers
FROM counts ORDER BY rank_no LIMIT 100"""

LISTING_CONFLICTS_SQL = _with(_FILES, _LINES, _CLEAN, _LISTINGS) + """
SELECT barcode, count(*) AS n_listings, list_sort(list(listing_id)) AS listing_ids,
       barcode IN (SELECT barcode FROM clean) AS offered
FROM listings WHERE listing_id IS NOT NULL
GROUP BY barcode HAVING count(*) >= 2"""

SHARED_LISTINGS_SQL = _with(_FILES, _LINES, _CLEAN, _LISTINGS) + """
SELECT listing_id, count(*) AS n_barcodes, list_sort(list(barcode)) AS barcodes,
       count(*) FILTER (WHERE barcode IN (SELECT barcode FROM clean)) AS offered_barcodes
FROM listings WHERE listing_id IS NOT NULL
GROUP BY listing_id HAVING count(*) >= 2"""

PROHIBITED_ONLY_SQL = _with(_FILES, _LINES, _CLEAN, _LISTINGS) + """
, per_barcode AS (
  SELECT barcode, count(*) AS n_pairs, bool_and(coalesce(prohibited = 1, false)) AS all_prohibited
  FROM merged_pairs WHERE source = 'catalog' GROUP BY barcode
)
SELECT p.barcode, p.n_pairs, count(DISTINCT c.offer_id) AS n_offers
FROM per_barcode p JOIN clean c ON c.barcode = p.barcode
WHERE p.all_prohibited
GROUP BY p.barcode, p.n_pairs"""

STOCK_BY_MONTH_SQL = _with(_FILES, _LINES, _CLEAN) + """
SELECT c.barcode, date_trunc('month', f.received_at AT TIME ZONE 'UTC')::DATE AS month,
       sum(c.qty)::BIGINT AS known_stock, count(DISTINCT c.offer_id) AS n_offers,
       count(DISTINCT c.supplier_id) AS n_suppliers
FROM clean c JOIN files f ON f.offer_id = c.offer_id
WHERE c.qty IS NOT NULL
GROUP BY 1, 2"""

MATCH_RATE_SQL = _with(_FILES, _LINES, _CLEAN, _LISTINGS) + """
, pairs AS (SELECT DISTINCT supplier_id, barcode FROM clean)
SELECT supplier_id, count(*) AS n_barcodes,
       count(*) FILTER (WHERE barcode NOT IN (SELECT barcode FROM missing)) AS in_catalog,
       count(*) FILTER (WHERE barcode IN (SELECT barcode FROM lookup_pairs)) AS looked_up,
       count(*) FILTER (WHERE barcode IN (SELECT barcode FROM missing)
                        AND barcode NOT IN (SELECT barcode FROM lookup_pairs)) AS still_missing
FROM pairs GROUP BY supplier_id"""

MISSING_PRIORITY_SQL = _with(_FILES, _LINES, _CLEAN, _LISTINGS) + """
, stats AS (
  SELECT barcode, count(DISTINCT supplier_id) AS n_suppliers, count(DISTINCT offer_id) AS n_offers,
         sum(qty)::BIGINT AS known_stock
  FROM clean
  WHERE barcode IN (SELECT barcode FROM missing) AND barcode NOT IN (SELECT barcode FROM lookup_pairs)
  GROUP BY barcode
)
SELECT barcode, n_suppliers, n_offers, known_stock,
       row_number() OVER (ORDER BY n_offers DESC, known_stock DESC NULLS LAST, barcode) AS priority
FROM stats"""

MISSING_BATCHES_SQL = _with(_FILES, _LINES, _CLEAN, _LISTINGS) + """
, ranked AS (SELECT barcode, row_number() OVER (ORDER BY barcode) - 1 AS i FROM missing)
SELECT (i // 1000)::INT AS batch_no, count(*)::INT AS n_codes,
       string_agg(barcode::VARCHAR, ' ' ORDER BY barcode) AS codes
FROM ranked GROUP BY 1"""

BACKFILLED_DESCRIPTIONS_SQL = _with(_FILES, _LINES, _CLEAN, _LISTINGS) + """
, offered AS (SELECT DISTINCT offer_id, barcode FROM clean)
SELECT o.offer_id, o.barcode, l.listing_id, coalesce(l.sku, d.all_description) AS description,
       l.sku IS NOT NULL AS from_catalog
FROM offered o
JOIN listings l ON l.barcode = o.barcode
LEFT JOIN first_description d ON d.offer_id = o.offer_id AND d.barcode = o.barcode"""

LATEST_REPORT_SQL = _with(_FILES, _LINES, _CLEAN, _LISTINGS, _MARKET, _REPORT) + """
, latest AS (
  SELECT supplier_id, arg_max(offer_id, (received_at, offer_id)) AS offer_id FROM files GROUP BY supplier_id
)
SELECT l.supplier_id, r.* FROM report r JOIN latest l ON l.offer_id = r.offer_id"""

PRICE_CHANGES_SQL = _with(_FILES, _LINES, _CLEAN) + """
, priced AS (
  SELECT c.supplier_id, c.barcode, c.offer_id, f.received_at, min(c.price) AS price
  FROM clean c JOIN files f ON f.offer_id = c.offer_id
  WHERE c.price IS NOT NULL
  GROUP BY ALL
), with_prev AS (
  SELECT *, lag(offer_id) OVER w AS prev_offer_id, lag(price) OVER w AS prev_price
  FROM priced WINDOW w AS (PARTITION BY supplier_id, barcode ORDER BY received_at, offer_id)
)
SELECT supplier_id, barcode, offer_id, received_at, price, prev_offer_id, prev_price,
       CASE WHEN prev_price <> 0 THEN price::DOUBLE / prev_price::DOUBLE - 1 END AS change
FROM with_prev WHERE prev_offer_id IS NOT NULL"""

REPORT_BY_BRAND_SQL = _with(_FILES, _LINES, _CLEAN, _LISTINGS, _MARKET, _REPORT) + """
SELECT t.brand, count(*) AS n_rows, count(DISTINCT r.offer_id) AS n_offers,
       count(DISTINCT r.listing_id) AS n_listings,
       (sum(r.buy_box) / count(r.buy_box))::DOUBLE AS avg_buy_box,
       (sum(r.fee) / count(r.fee))::DOUBLE AS avg_fee
FROM report r LEFT JOIN typed t ON t.offer_id = r.offer_id AND t.row_no = r.first_row_no
GROUP BY t.brand"""

_REQUESTED = """
requested AS (
  SELECT DISTINCT listing_id FROM listings
  WHERE listing_id IS NOT NULL AND barcode IN (SELECT barcode FROM clean)
)"""

MARKET_REJECTIONS_SQL = _with(_FILES, _LINES, _CLEAN, _LISTINGS, _MARKET, _REQUESTED) + """
, tested AS (
  SELECT listing_id, coalesce(rank_now < 250000 AND rank_30d < 250000, false) AS rank_ok,
         bb IS NOT NULL AND fba_fee IS NOT NULL AS priced
  FROM market_rows
), per_listing AS (
  SELECT listing_id, count(*) AS n_rows, count(*) FILTER (WHERE rank_ok AND priced) AS n_kept,
         bool_or(rank_ok) AS any_rank_ok
  FROM tested GROUP BY listing_id
)
SELECT q.listing_id, coalesce(p.n_rows, 0) AS n_rows, coalesce(p.n_kept, 0) AS n_kept,
       CASE WHEN coalesce(p.n_kept, 0) > 0 THEN 'kept' WHEN coalesce(p.n_rows, 0) = 0 THEN 'absent'
            WHEN NOT p.any_rank_ok THEN 'rank' ELSE 'price_or_fee' END AS reason
FROM requested q LEFT JOIN per_listing p ON p.listing_id = q.listing_id"""

LISTING_BATCHES_SQL = _with(_FILES, _LINES, _CLEAN, _LISTINGS, _REQUESTED) + """
, ranked AS (SELECT listing_id, row_number() OVER (ORDER BY listing_id) - 1 AS i FROM requested)
SELECT (i // 1000)::INT AS batch_no, count(*)::INT AS n_ids,
       string_agg(listing_id, ' ' ORDER BY listing_id) AS ids
FROM ranked GROUP BY 1"""

MARKET_CHANGES_SQL = _with(_MARKET) + """
, rows AS (
  SELECT DISTINCT {listing} AS listing_id, title, rank_now, rank_30d, {now} AS buy_box_now,
         {d30} AS buy_box_30d, {d90} AS buy_box_90d, {fee} AS fba_fee, captured_at
  FROM market_stats
), clear AS (
  SELECT * FROM rows WHERE listing_id NOT IN (
    SELECT listing_id FROM rows GROUP BY listing_id, captured_at HAVING count(*) > 1)
), with_prev AS (
  SELECT *, lag(captured_at) OVER w AS prev_captured_at, lag(rank_now) OVER w AS prev_rank,
         lag(buy_box_now) OVER w AS prev_buy_box
  FROM clear WINDOW w AS (PARTITION BY listing_id ORDER BY captured_at)
)
SELECT listing_id, captured_at, prev_captured_at, rank_now - prev_rank AS rank_change,
       buy_box_now - prev_buy_box AS buy_box_change
FROM with_prev WHERE prev_captured_at IS NOT NULL""".format(
    listing=_trim("listing_id"),
    now=_fix_nan("buy_box_now"),
    d30=_fix_nan("buy_box_30d"),
    d90=_fix_nan("buy_box_90d"),
    fee=_fix_nan("fba_fee"),
)

CATALOG_QUALITY_SQL = _with(_LISTINGS.split("catalog_pairs AS")[0].rstrip().rstrip(",")) + """
, linked AS (SELECT * FROM catalog WHERE barcode IS NOT NULL AND listing_id IS NOT NULL)
SELECT count(*) AS rows,
       count(*) FILTER (WHERE {bc} IS NULL OR {bc} = 0) AS bad_barcode,
       count(*) FILTER (WHERE {blank}) AS null_listing,
       count(*) FILTER (WHERE listing_id <> {trimmed}) AS padded_listing,
       count(*) FILTER (WHERE sku IS NULL) AS null_sku,
       count(*) FILTER (WHERE prohibited = 1) AS prohibited,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM catalog_entries)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT barcode FROM linked GROUP BY barcode
                              HAVING count(DISTINCT listing_id) >= 2)) AS multi_listing_barcodes,
       (SELECT count(*) FROM (SELECT listing_id FROM linked GROUP BY listing_id
                              HAVING count(DISTINCT barcode) >= 2)) AS multi_barcode_listings
FROM catalog_entries""".format(
    bc=_whole("barcode"), blank=_blank("listing_id"), trimmed=_trim("listing_id")
)

CATALOG_AFTER_MERGE_SQL = _with(_FILES, _LINES, _CLEAN, _LISTINGS) + """
SELECT barcode, listing_id,
       CASE WHEN bool_or(in_catalog) THEN 'catalog' ELSE 'lookup' END AS source,
       CASE WHEN bool_or(prohibited = 1) THEN 1 ELSE min(prohibited) END AS prohibited,
       min(sku) AS sku
FROM (SELECT barcode, listing_id, sku, prohibited, true AS in_catalog FROM catalog WHERE barcode IS NOT NULL
      UNION ALL
      SELECT barcode, listing_id, NULL, NULL, false FROM lookup_pairs)
GROUP BY barcode, listing_id"""

PRICE_MOVES_SQL = _with(_FILES, _LINES, _CLEAN, _LISTINGS, _MARKET) + """,
days AS (
  SELECT e.listing_id, e.day, min(m.buy_box) AS buy_box
  FROM (SELECT listing_id, captured_at::DATE AS day, max(captured_at) AS last FROM market_rows GROUP BY ALL) e
  LEFT JOIN market m ON m.listing_id = e.listing_id AND m.captured_at = e.last
  GROUP BY ALL
),
moves AS (SELECT *, lag(buy_box) OVER (PARTITION BY listing_id ORDER BY day) AS prev_buy_box FROM days)
SELECT m.day AS changed_on, u.offer_id, m.listing_id,
       CASE WHEN prev_buy_box IS NULL THEN 'entered' WHEN buy_box IS NULL THEN 'left' ELSE 'repriced' END AS change,
       prev_buy_box, buy_box
FROM moves m
JOIN (SELECT DISTINCT c.offer_id, p.listing_id FROM clean c JOIN listings p USING (barcode)) u USING (listing_id)
JOIN (SELECT DISTINCT offer_id, received_at::DATE AS received_on FROM offer_files) f ON f.offer_id = u.offer_id
WHERE buy_box IS DISTINCT FROM prev_buy_box AND received_on < m.day"""

DAILY_REPORTS_SQL = _with(_FILES, _LINES, _CLEAN, _LISTINGS, _MARKET) + """,
run_days AS (SELECT DISTINCT offer_id, received_at::DATE AS run_date FROM offer_files),
exported AS (
  SELECT {listing} AS listing_id, {code} AS barcode, exported_at::DATE AS exported_on
  FROM code_lookups, unnest(string_split(coalesce(ean_codes, upc_codes), ',')) AS u(code)
),
found AS (
  SELECT c.barcode, min(d.run_date) AS found_on
  FROM clean c JOIN run_days d USING (offer_id) JOIN exported e ON e.barcode = c.barcode AND e.exported_on <= d.run_date
  WHERE c.barcode IN (SELECT barcode FROM missing)
  GROUP BY c.barcode
),
known AS (
  SELECT barcode, listing_id, sku, DATE '0001-01-01' AS known_on FROM listings WHERE source = 'catalog'
  UNION ALL
  SELECT DISTINCT barcode, e.listing_id, NULL, f.found_on
  FROM found f JOIN exported e USING (barcode) WHERE e.exported_on <= f.found_on
),
last_exports AS (
  SELECT d.run_date, m.listing_id, max(m.captured_at) AS captured_at
  FROM (SELECT DISTINCT run_date FROM run_days) d JOIN market_rows m ON m.captured_at::DATE <= d.run_date
  GROUP BY ALL
)
SELECT r.run_date, c.offer_id, c.first_row_no, c.barcode, k.listing_id, coalesce(k.sku, t.all_description) AS description,
       CASE WHEN c.has_qty THEN c.qty::VARCHAR || CASE WHEN c.qty_plus THEN '+' ELSE '' END END AS qty,
       c.price, m.fee, m.buy_box, NULL::DECIMAL(18,4) AS target, NULL::DECIMAL(18,4) AS cost, c.extras
FROM clean c
JOIN run_days r USING (offer_id)
JOIN known k ON k.barcode = c.barcode AND k.known_on <= r.run_date
JOIN last_exports l ON l.run_date = r.run_date AND l.listing_id = k.listing_id
JOIN market m ON m.listing_id = l.listing_id AND m.captured_at = l.captured_at
LEFT JOIN first_description t ON t.offer_id = c.offer_id AND t.barcode = c.barcode""".format(
    listing=_trim("listing_id"), code=_whole("code")
)

EXPLAINED_LINES_SQL = _with(_FILES, _LINES, _CLEAN, _LISTINGS, _MARKET) + """,
products AS (
  SELECT p.barcode, bool_or(p.prohibited IS DISTINCT FROM 1) AS sellable,
         count(m.captured_at) FILTER (WHERE p.prohibited IS DISTINCT FROM 1) AS n_rows,
         count(*) FILTER (WHERE p.prohibited IS DISTINCT FROM 1 AND rank_now < 250000 AND rank_30d < 250000) AS n_ranked,
         count(*) FILTER (WHERE p.prohibited IS DISTINCT FROM 1 AND rank_now < 250000 AND rank_30d < 250000
                            AND bb IS NOT NULL AND fba_fee IS NOT NULL) AS n_kept
  FROM merged_pairs p LEFT JOIN market_rows m USING (listing_id) WHERE p.listing_id <> '' GROUP BY p.barcode
)
SELECT t.offer_id, t.row_no, t.barcode,
       CASE WHEN f.row_no IS NULL THEN 'no_barcode' WHEN f.denied THEN 'restricted_brand' WHEN NOT f.stocked THEN 'low_stock'
            WHEN p.barcode IS NULL THEN 'no_listing' WHEN NOT p.sellable THEN 'prohibited' WHEN n_rows = 0 THEN 'no_market_data'
            WHEN n_ranked = 0 THEN 'rank' WHEN n_kept = 0 THEN 'price_or_fee' ELSE 'reported' END AS outcome
FROM typed t
LEFT JOIN flags f ON f.offer_id = t.offer_id AND f.row_no = t.row_no
LEFT JOIN products p ON p.barcode = t.barcode"""

# every version of a line is typed, and each day of an offer takes the latest ones until then
LATE_CHANGES_SQL = _with(
    _FILES,
    "dl AS (SELECT DISTINCT ON (offer_id, row_no, loaded_at) *, loaded_at AS first_loaded_at FROM offer_lines)",
    _TYPED_LINES,
    _CLEAN,
) + """,
days AS (
  SELECT offer_id, day, lag(day) OVER (PARTITION BY offer_id ORDER BY day) AS prev_day
  FROM (SELECT DISTINCT offer_id, loaded_at::DATE AS day FROM typed)
),
held AS (
  SELECT d.day, t.offer_id, t.row_no, max(t.loaded_at) AS loaded_at
  FROM days d JOIN typed t ON t.offer_id = d.offer_id AND t.loaded_at::DATE <= d.day
  GROUP BY ALL
),
products AS (
  SELECT h.day, offer_id, f.barcode, min(f.price) AS price, sum(f.qty)::BIGINT AS qty
  FROM held h JOIN flags f USING (offer_id, row_no, loaded_at) WHERE f.kept GROUP BY ALL
),
after AS (SELECT d.offer_id, d.day, p.barcode, p.price, p.qty FROM days d JOIN products p USING (offer_id, day)),
before AS (
  SELECT d.offer_id, d.day, p.barcode, p.price, p.qty FROM days d JOIN products p ON p.offer_id = d.offer_id AND p.day = d.prev_day
)
SELECT day AS changed_on, offer_id, barcode,
       CASE WHEN b.offer_id IS NULL THEN 'added' WHEN a.offer_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.price AS prev_price, a.price, b.qty AS prev_qty, a.qty
FROM after a FULL JOIN before b USING (offer_id, day, barcode)
JOIN files r USING (offer_id)
WHERE day > r.received_at::DATE
  AND (a.offer_id IS NULL OR b.offer_id IS NULL OR a.price IS DISTINCT FROM b.price OR a.qty IS DISTINCT FROM b.qty)"""
