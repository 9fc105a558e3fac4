"""The pipeline's results restated as DuckDB SQL over the input tables.

Each constant computes one job's result from the tables registered as views
under their own names (revenue_feed, revenue_history, metadata_landed,
api_responses, dashboard_selections).  It is an independent statement of
the same rules, used by the tests to check the Spark jobs.  Approximate,
Unicode-normalising and replayed-run jobs have no SQL form here.
"""

from __future__ import annotations

# Missing-value tokens, as in marquee.functions.text.NULL_TOKENS.
_TOKENS = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', "
           "'1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', "
           "'nan', 'null'")


def _text(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _int(c: str) -> str:
    t = _text(c)
    return (f"CASE WHEN regexp_matches({t}, '^-?[0-9]+(\\.0+)?$') "
            f"THEN TRY_CAST(regexp_extract({t}, '^(-?[0-9]+)', 1) AS BIGINT) END")


def _h(*cols: str) -> str:
    parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), 'None')" for c in cols)
    return f"md5(concat_ws('|', {parts}))"


def _utc_date(e: str) -> str:
    return f"strftime(DATE '1970-01-01' + CAST(floor({e} / 86400) AS INTEGER), '%Y-%m-%d')"


_META = ["title", "year", "rated", "released", "runtime", "genre", "director", "writer",
         "actors", "plot", "language", "country", "awards", "poster", "imdb_rating",
         "rotten_tomatoes", "metacritic", "metascore", "imdb_votes", "imdb_id", "box_office",
         "production", "website"]
_API = {"title": "Title", "year": "Year", "rated": "Rated", "released": "Released",
        "runtime": "Runtime", "genre": "Genre", "director": "Director", "writer": "Writer",
        "actors": "Actors", "plot": "Plot", "language": "Language", "country": "Country",
        "awards": "Awards", "poster": "Poster", "metascore": "Metascore",
        "imdb_votes": "imdbVotes", "imdb_id": "imdbID", "box_office": "BoxOffice",
        "production": "Production", "website": "Website"}
_ATTRS = [c for c in _META[1:] if c != "website"]


def _kind(src: str) -> str:
    return (f"CASE WHEN contains({src}, 'Internet Movie Database') OR contains({src}, 'IMDb') "
            f"THEN 'imdb' WHEN contains({src}, 'Rotten Tomatoes') THEN 'rotten_tomatoes' "
            f"WHEN contains({src}, 'Metacritic') THEN 'metacritic' END")


def _last(kind: str) -> str:
    lst = f"list_filter(rs, lambda x: {_kind('x.src')} = '{kind}')"
    return f"CASE WHEN len({lst}) > 0 THEN coalesce({lst}[-1].val, '') END"


_FLAT = ",\n    ".join(
    [f"json_extract_string(body, '$.{_API[c]}') AS {c}" if c in _API else
     (f"CASE WHEN coalesce({_last('imdb')}, '') <> '' THEN {_last('imdb')} "
      f"ELSE json_extract_string(body, '$.imdbRating') END AS imdb_rating"
      if c == "imdb_rating" else f"{_last(c)} AS {c}")
     for c in _META])

_ORDER_META = ", ".join(f"{c} DESC NULLS LAST" for c in ["_tf_ingestion_time", *_META[1:]])
_WIDE_MOVIE_COLS = ", ".join(["title", "m.year AS release_year",
                              *[f"m.{c}" for c in _ATTRS if c != "year"]])

CTES = f"""
typed AS (
  SELECT {_text('id')} AS id, {_text('date')} AS date, {_text('title')} AS title,
         {_int('revenue')} AS revenue, {_int('theaters')} AS theaters,
         {_text('distributor')} AS distributor, delivery_epoch
  FROM revenue_feed),
checked AS (
  SELECT *, CASE WHEN id IS NULL THEN 'missing_id'
                 WHEN date IS NULL OR NOT regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                      OR substr(date, 1, 4) = '0000' OR try_strptime(date, '%Y-%m-%d') IS NULL
                 THEN 'bad_date'
                 WHEN title IS NULL THEN 'missing_title' END AS reason
  FROM typed),
bronze AS (
  SELECT id, date, title, revenue, theaters, distributor,
         delivery_epoch AS _tf_ingestion_time, {_utc_date('delivery_epoch')} AS _tf_ingestion_date
  FROM checked WHERE reason IS NULL),
history_mark AS (SELECT coalesce(max(_tf_ingestion_time), 0) AS mark FROM revenue_history),
delta AS (SELECT b.* FROM bronze b, history_mark m WHERE b._tf_ingestion_time > m.mark),
silver AS (
  SELECT id, date, title, revenue, theaters, distributor, _tf_ingestion_time, _tf_ingestion_date
  FROM (SELECT *, row_number() OVER (PARTITION BY date, title ORDER BY
          _tf_ingestion_time DESC NULLS LAST, id DESC NULLS LAST, revenue DESC NULLS LAST,
          theaters DESC NULLS LAST, distributor DESC NULLS LAST, side DESC) AS rn
        FROM (SELECT *, 0 AS side FROM revenue_history
              UNION ALL BY NAME SELECT *, 1 AS side FROM delta))
  WHERE rn = 1),
responses AS (
  SELECT request_seq, run_epoch, requested_title,
         CASE WHEN coalesce(json_valid(body), false) THEN body END AS body,
         coalesce(json_valid(body), false) AS v FROM api_responses),
classified AS (
  SELECT request_seq, run_epoch, requested_title, body,
    CASE WHEN NOT (v AND json_type(body) = 'OBJECT'
                   AND coalesce(json_type(body, '$.Ratings') IN ('ARRAY', 'NULL'), true)
                   AND coalesce(list_bool_and(list_transform(json_extract(body, '$.Ratings[*]'),
                                lambda x: json_type(x) = 'OBJECT')), true))
         THEN 'error'
         WHEN json_extract_string(body, '$.Response') = 'False'
              AND coalesce(contains(lower(json_extract_string(body, '$.Error')), 'limit'), false)
         THEN 'rate_limited'
         WHEN json_extract_string(body, '$.Response') = 'False' THEN 'not_found'
         ELSE 'ok' END AS status
  FROM responses),
cuts AS (SELECT run_epoch, min(request_seq) AS cut FROM classified
         WHERE status = 'rate_limited' GROUP BY run_epoch),
accepted AS (
  SELECT c.* FROM classified c LEFT JOIN cuts USING (run_epoch)
  WHERE status = 'ok' AND (cut IS NULL OR request_seq < cut)),
pending AS (
  SELECT DISTINCT title FROM bronze
  WHERE title IS NOT NULL AND title NOT IN (SELECT title FROM metadata_landed WHERE title IS NOT NULL)),
kept AS (SELECT * FROM classified WHERE requested_title IN (SELECT title FROM pending)),
kept_cuts AS (SELECT run_epoch, min(request_seq) AS cut FROM kept
              WHERE status = 'rate_limited' GROUP BY run_epoch),
kept_accepted AS (
  SELECT k.* FROM kept k LEFT JOIN kept_cuts USING (run_epoch)
  WHERE status = 'ok' AND (cut IS NULL OR request_seq < cut)),
rated AS (
  SELECT *, list_transform(coalesce(json_extract(body, '$.Ratings[*]'), []),
              lambda x: {{'src': coalesce(json_extract_string(x, '$.Source'), ''),
                    'val': json_extract_string(x, '$.Value')}}) AS rs
  FROM kept_accepted),
appended AS (
  SELECT {_FLAT},
    run_epoch AS _tf_ingestion_time, {_utc_date('run_epoch')} AS _tf_ingestion_date
  FROM rated),
bronze_meta AS (SELECT * FROM metadata_landed UNION ALL BY NAME SELECT * FROM appended),
silver_meta AS (
  SELECT {', '.join(_META)}, _tf_ingestion_time, _tf_ingestion_date
  FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY {_ORDER_META}) AS rn
        FROM bronze_meta) WHERE rn = 1),
fact AS (
  SELECT {_h('title', 'date')} AS _sk_revenue_id, {_h('title')} AS _sk_movie,
         {_h('distributor')} AS _sk_distributor, date, revenue, theaters
  FROM silver),
movies AS (
  SELECT {_h('t.title')} AS _sk_movie, t.title,
         {', '.join(f'm.{c}' if c != 'imdb_rating' else
                    "CASE WHEN regexp_matches(split_part(m.imdb_rating, '/', 1), "
                    "'^[+-]?[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST(split_part(m.imdb_rating, '/', 1) "
                    "AS DOUBLE) END AS imdb_rating" for c in _ATTRS)},
         CAST(CASE WHEN m.title IS NULL THEN 0 ELSE 1 END AS INTEGER) AS is_enriched
  FROM (SELECT DISTINCT title FROM silver) t LEFT JOIN silver_meta m ON m.title = t.title),
distributors AS (
  SELECT {_h('distributor')} AS _sk_distributor, distributor
  FROM (SELECT DISTINCT distributor FROM silver)),
wide AS (
  SELECT f._sk_revenue_id, f._sk_movie, f._sk_distributor, CAST(f.date AS DATE) AS date,
         f.revenue, f.theaters, {_WIDE_MOVIE_COLS}, m.is_enriched, d.distributor,
         CAST(year(CAST(f.date AS DATE)) AS INTEGER) AS year,
         CAST(month(CAST(f.date AS DATE)) AS INTEGER) AS month,
         strftime(CAST(f.date AS DATE), '%B') AS month_name,
         strftime(CAST(f.date AS DATE), '%A') AS day_of_week
  FROM fact f LEFT JOIN movies m USING (_sk_movie) LEFT JOIN distributors d USING (_sk_distributor)),
genre_rows AS (
  SELECT _sk_revenue_id, regexp_replace(g, '^\\s+|\\s+$', '', 'g') AS genre, revenue, theaters,
         imdb_rating, year, month
  FROM (SELECT *, unnest(string_split(genre, ',')) AS g FROM wide
        WHERE is_enriched = 1 AND genre IS NOT NULL))
"""


def q(body: str) -> str:
    return f"WITH {CTES}\n{body}"


REVENUE_ROWS_TYPED = q("SELECT * FROM typed")
REVENUE_INGEST_QUARANTINE = q("SELECT * FROM checked WHERE reason IS NOT NULL")
BRONZE_REVENUE = q("SELECT * FROM bronze")
NULL_DATE_ROWS = q("SELECT * FROM typed WHERE date IS NULL")
DUPLICATE_REVENUE_IDS = q("""SELECT delivery_epoch, id, count(*) AS count FROM typed
  WHERE id IS NOT NULL GROUP BY delivery_epoch, id HAVING count(*) > 1""")
DUPLICATE_TITLE_DATES = q("""SELECT delivery_epoch, title, date, count(*) AS count FROM typed
  WHERE title IS NOT NULL AND date IS NOT NULL GROUP BY ALL HAVING count(*) > 1""")
LATE_ARRIVING_ROWS = q(f"""SELECT date, title, first_epoch,
    CAST(CAST({_utc_date('first_epoch')} AS DATE) - CAST(date AS DATE) AS INTEGER) AS days_late
  FROM (SELECT date, title, min(_tf_ingestion_time) AS first_epoch FROM bronze GROUP BY ALL)
  WHERE CAST({_utc_date('first_epoch')} AS DATE) - CAST(date AS DATE) > 7""")
REVENUE_REVISION_KEYS = q("""SELECT date, title, count(DISTINCT (revenue, theaters, distributor))
    AS versions, min(_tf_ingestion_time) AS first_epoch, max(_tf_ingestion_time) AS last_epoch
  FROM (SELECT date, title, coalesce(CAST(revenue AS VARCHAR), '<null>') AS revenue,
               coalesce(CAST(theaters AS VARCHAR), '<null>') AS theaters,
               coalesce(distributor, '<null>') AS distributor, _tf_ingestion_time FROM bronze)
  GROUP BY date, title HAVING count(DISTINCT (revenue, theaters, distributor)) >= 2""")
PENDING_TITLE_REQUESTS = q("SELECT title FROM pending")
TITLE_KEY_COVERAGE = q("""SELECT
  (SELECT count(DISTINCT title) FROM bronze) AS source_keys,
  (SELECT count(DISTINCT title) FROM metadata_landed) AS known_keys,
  (SELECT count(*) FROM pending) AS pending_keys""")
CLASSIFIED_RESPONSES = q("SELECT request_seq, run_epoch, requested_title, status FROM classified")
RESPONSE_RATINGS = q(f"""SELECT request_seq,
    CASE WHEN coalesce({_last('imdb')}, '') <> '' THEN {_last('imdb')}
         ELSE json_extract_string(body, '$.imdbRating') END AS imdb_rating,
    {_last('rotten_tomatoes')} AS rotten_tomatoes, {_last('metacritic')} AS metacritic
  FROM (SELECT *, list_transform(coalesce(json_extract(body, '$.Ratings[*]'), []),
              lambda x: {{'src': coalesce(json_extract_string(x, '$.Source'), ''),
                    'val': json_extract_string(x, '$.Value')}}) AS rs
        FROM classified WHERE status = 'ok')""")
ACCEPTED_RESPONSES = q("SELECT request_seq, run_epoch, requested_title FROM accepted")
BRONZE_METADATA_APPEND = q("SELECT * FROM appended")
FETCH_RUN_SUMMARY = q("""SELECT run_epoch, count(*) AS requests,
    count(*) FILTER (WHERE status = 'ok') AS ok,
    count(*) FILTER (WHERE status = 'not_found') AS not_found,
    count(*) FILTER (WHERE status = 'error') AS error,
    count(*) FILTER (WHERE status = 'rate_limited') AS rate_limited,
    count(*) FILTER (WHERE status = 'ok' AND (cut IS NULL OR request_seq < cut)) AS accepted,
    min(cut) AS first_limit_seq
  FROM classified LEFT JOIN cuts USING (run_epoch) GROUP BY run_epoch""")
PERSISTENT_NOT_FOUND_TITLES = q("""SELECT requested_title, count(*) AS requests,
    min(run_epoch) AS first_run, max(run_epoch) AS last_run FROM classified
  GROUP BY requested_title
  HAVING count(*) >= 2 AND count(*) FILTER (WHERE status <> 'not_found') = 0""")
SILVER_REVENUE = q("SELECT * FROM silver")
SILVER_METADATA = q("SELECT * FROM silver_meta")
BRONZE_DELTA_SCAN = q("SELECT * FROM bronze WHERE _tf_ingestion_time > 1735689600")
REVENUE_HIGH_WATER_MARK = q("SELECT coalesce(max(_tf_ingestion_time), 0) AS mark FROM silver")
REVENUE_DEDUP_STATS = q("""SELECT count(*) AS before,
    (SELECT count(*) FROM (SELECT DISTINCT date, title FROM delta)) AS after,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT date, title FROM delta)) AS removed
  FROM delta""")
REVENUE_MERGE_STATS = q("""SELECT i.n - (s.n - h.n) AS updated, s.n - h.n AS inserted, s.n AS total
  FROM (SELECT count(*) AS n FROM silver) s, (SELECT count(*) AS n FROM revenue_history) h,
       (SELECT count(*) AS n FROM (SELECT DISTINCT date, title FROM delta)) i""")
MOVIE_ATTRIBUTE_HISTORY = q(f"""SELECT title, _tf_ingestion_time AS valid_from,
    lead(_tf_ingestion_time) OVER (PARTITION BY title ORDER BY _tf_ingestion_time) AS valid_to,
    lead(_tf_ingestion_time) OVER (PARTITION BY title ORDER BY _tf_ingestion_time) IS NULL
      AS is_current, {', '.join(_META[1:])}
  FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY _tf_ingestion_time) AS k,
          {' AND '.join(f'{c} IS NOT DISTINCT FROM lag({c}) OVER (PARTITION BY title ORDER BY _tf_ingestion_time)' for c in _META[1:])} AS same
        FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title, _tf_ingestion_time
                ORDER BY {_ORDER_META}) AS rn FROM bronze_meta WHERE title IS NOT NULL)
              WHERE rn = 1))
  WHERE k = 1 OR NOT same""")
FACT_REVENUES = q("SELECT * FROM fact")
DIM_MOVIES = q("SELECT * FROM movies")
DIM_DISTRIBUTOR = q("SELECT * FROM distributors")
REVENUE_WIDE_VIEW = q("SELECT * FROM wide")
TOP_DISTRIBUTORS_BY_REVENUE = q("""SELECT distributor, CAST(coalesce(sum(revenue), 0) AS BIGINT)
    AS revenue FROM wide WHERE distributor IS NOT NULL GROUP BY distributor
  ORDER BY revenue DESC, distributor LIMIT 10""")
GOLD_TABLE_COUNTS = q("""SELECT (SELECT count(*) FROM fact) AS fact_rows,
  (SELECT count(*) FROM movies) AS movie_rows, (SELECT count(*) FROM distributors)
  AS distributor_rows""")
FACT_JOIN_AUDIT = q("""SELECT * FROM (VALUES
  ('both', (SELECT count(*) FROM fact WHERE _sk_movie IN (SELECT _sk_movie FROM movies))),
  ('left_only', (SELECT count(*) FROM fact WHERE _sk_movie NOT IN (SELECT _sk_movie FROM movies))),
  ('right_only', 0), ('total', (SELECT count(*) FROM fact))) t(match, rows)""")
ORPHAN_FACT_ROWS = q("""SELECT * FROM fact WHERE _sk_movie NOT IN (SELECT _sk_movie FROM movies)
  ORDER BY _sk_revenue_id LIMIT 5""")
MULTI_DISTRIBUTOR_TITLES = q("""SELECT title, count(DISTINCT distributor) AS distributors,
    arg_min(distributor, date) AS first_distributor, arg_max(distributor, date) AS last_distributor
  FROM silver WHERE distributor IS NOT NULL GROUP BY title HAVING count(DISTINCT distributor) >= 2""")
TITLE_DAY_COVERAGE = q("""SELECT title, min(date) AS first_date, max(date) AS last_date,
    count(DISTINCT date) AS days_present,
    CAST(CAST(max(date) AS DATE) - CAST(min(date) AS DATE) + 1 AS INTEGER) AS days_spanned,
    count(DISTINCT date) / (CAST(max(date) AS DATE) - CAST(min(date) AS DATE) + 1) AS coverage
  FROM silver GROUP BY title""")
_KPI = """count(*) AS records, CAST(coalesce(sum(revenue), 0) AS BIGINT) AS total_revenue,
    count(DISTINCT _sk_movie) AS unique_movies, avg(theaters) AS avg_theaters,
    avg(imdb_rating) AS avg_rating,
    coalesce(100.0 * sum(is_enriched) / nullif(count(*), 0), 0) AS enrichment_rate"""
KPI_SUMMARY = q(f"SELECT {_KPI} FROM wide")


def _half_even(n: str, d: str) -> str:
    """Integer n / d rounded half to even, exactly (n >= 0 or any sign, d > 0)."""
    fl = f"floor(({n}) / ({d}))"
    r = f"(({n}) - {fl} * ({d}))"
    return (f"CAST(CASE WHEN 2 * {r} > ({d}) OR (2 * {r} = ({d}) AND {fl} % 2 = 1) "
            f"THEN {fl} + 1 ELSE {fl} END AS HUGEINT)")


FORMATTED_KPIS = q(f"""SELECT format('{{:,}}', n) AS records_label,
    '$' || CASE WHEN tt < 0 THEN '-' ELSE '' END || CAST(abs(tt) // 10 AS VARCHAR) || '.'
      || CAST(abs(tt) % 10 AS VARCHAR) || 'M' AS total_revenue_label,
    format('{{:,}}', movies) AS unique_movies_label,
    CASE WHEN tn = 0 THEN 'N/A' ELSE format('{{:,}}', {_half_even('ts', 'tn')}) END
      AS avg_theaters_label,
    CASE WHEN rn = 0 THEN 'N/A' ELSE CAST({_half_even('rs', 'rn * 100000')} // 10 AS VARCHAR)
      || '.' || CAST({_half_even('rs', 'rn * 100000')} % 10 AS VARCHAR) END AS avg_rating_label,
    CASE WHEN n = 0 THEN '0%' ELSE CAST({_half_even('100 * e', 'n')} AS VARCHAR) || '%' END
      AS enrichment_rate_label
  FROM (SELECT *, {_half_even('total', '100000')} AS tt FROM (
    SELECT count(*) AS n, CAST(coalesce(sum(revenue), 0) AS HUGEINT) AS total,
           count(DISTINCT _sk_movie) AS movies, CAST(coalesce(sum(theaters), 0) AS HUGEINT) AS ts,
           count(theaters) AS tn,
           CAST(coalesce(sum(CAST(round(imdb_rating * 1000000) AS BIGINT)), 0) AS HUGEINT) AS rs,
           count(imdb_rating) AS rn, coalesce(sum(is_enriched), 0) AS e
    FROM wide))""")
DAILY_REVENUE = q("SELECT date, CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue FROM wide GROUP BY date")
MONTHLY_REVENUE = q("""SELECT year, month, month_name, CAST(coalesce(sum(revenue), 0) AS BIGINT)
    AS revenue, month_name || ' ' || CAST(year AS VARCHAR) AS period FROM wide GROUP BY ALL""")
WEEKDAY_REVENUE = q("""SELECT d.day_of_week, r.revenue FROM (VALUES (1, 'Monday'), (2, 'Tuesday'),
    (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) d(i, day_of_week)
  LEFT JOIN (SELECT day_of_week, CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue
             FROM wide GROUP BY day_of_week) r USING (day_of_week) ORDER BY d.i""")
DATE_BOUNDS = q("SELECT min(date) AS min_date, max(date) AS max_date FROM wide")
DISTRIBUTOR_OPTIONS = q("SELECT DISTINCT distributor FROM wide WHERE distributor IS NOT NULL")
GENRE_OPTIONS = q("""SELECT DISTINCT regexp_replace(g, '^\\s+|\\s+$', '', 'g') AS genre
  FROM (SELECT unnest(string_split(genre, ',')) AS g FROM wide WHERE genre IS NOT NULL)""")
RATING_VS_REVENUE = q("""SELECT title, CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue,
    max(imdb_rating) AS imdb_rating, avg(theaters) AS theaters FROM wide WHERE is_enriched = 1
  GROUP BY title HAVING max(imdb_rating) IS NOT NULL AND avg(theaters) IS NOT NULL""")
FILTERED_WIDE_ROWS = q("""SELECT _sk_revenue_id, date, title, revenue, distributor, genre, is_enriched
  FROM wide WHERE is_enriched = 1 AND date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
    AND distributor = 'Meridian Lantern Pictures' AND regexp_matches(genre, 'drama', 'i')""")
SAMPLE_ROWS = q("""SELECT date, title, revenue, theaters, distributor, imdb_rating, is_enriched
  FROM wide ORDER BY date, title LIMIT 20""")
GENRE_ROWS = q("SELECT _sk_revenue_id, genre, revenue, theaters, imdb_rating FROM genre_rows")
TOP_GENRES_BY_REVENUE = q("""SELECT genre, CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue
  FROM genre_rows GROUP BY genre ORDER BY revenue DESC, genre LIMIT 10""")
TOP_GENRES_BY_RATING = q("""SELECT genre, avg(imdb_rating) AS imdb_rating FROM genre_rows
  GROUP BY genre ORDER BY imdb_rating DESC NULLS LAST, genre LIMIT 10""")
GENRE_DISTRIBUTION = q("""SELECT genre, rows, rows / sum(rows) OVER () AS share FROM (
  SELECT genre, count(*) AS rows FROM genre_rows GROUP BY genre ORDER BY rows DESC, genre LIMIT 8)""")
TOP_DISTRIBUTORS_BY_MOVIES = q("""SELECT distributor, count(DISTINCT _sk_movie) AS movies FROM wide
  WHERE distributor IS NOT NULL GROUP BY distributor ORDER BY movies DESC, distributor LIMIT 10""")
DISTRIBUTOR_MARKET_SHARE = q("""SELECT distributor, revenue,
    CASE WHEN sum(revenue) OVER () = 0 THEN NULL ELSE revenue / sum(revenue) OVER () END AS share
  FROM (SELECT distributor, CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue FROM wide
        WHERE distributor IS NOT NULL GROUP BY distributor ORDER BY revenue DESC, distributor LIMIT 8)""")
TOP_MOVIES_BY_REVENUE = q("""SELECT title, CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue,
    avg(theaters) AS theaters, max(imdb_rating) AS imdb_rating,
    arg_min(distributor, date) FILTER (WHERE distributor IS NOT NULL) AS distributor
  FROM wide GROUP BY title, _sk_movie ORDER BY revenue DESC, title LIMIT 10""")
TOP_MOVIES_BY_RATING = q("""SELECT title, max(imdb_rating) AS imdb_rating,
    CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue, max(genre) AS genre, min(year) AS year
  FROM wide WHERE is_enriched = 1 GROUP BY title, _sk_movie
  ORDER BY imdb_rating DESC NULLS LAST, title LIMIT 10""")
FILTERED_COMPLETENESS = q("""SELECT CAST(coalesce(sum(is_enriched), 0) AS BIGINT) AS enriched_count,
    coalesce(100.0 * sum(is_enriched) / nullif(count(*), 0), 0) AS enriched_pct,
    count(*) FILTER (WHERE revenue IS NULL) AS missing_revenue,
    count(*) FILTER (WHERE theaters IS NULL) AS missing_theaters,
    count(*) FILTER (WHERE distributor IS NULL) AS missing_distributor FROM wide""")
ENRICHMENT_COVERAGE = q("""SELECT is_enriched, count(*) AS count,
    CASE WHEN is_enriched = 1 THEN 'Enriched' ELSE 'Not Enriched' END AS label
  FROM wide GROUP BY is_enriched""")
_SELECTED = """FROM dashboard_selections s JOIN wide w ON
      (NOT s.enriched_only OR w.is_enriched = 1)
  AND (s.start_date IS NULL OR s.end_date IS NULL
       OR w.date BETWEEN CAST(s.start_date AS DATE) AND CAST(s.end_date AS DATE))
  AND (s.distributor IS NULL OR s.distributor = 'All' OR w.distributor = s.distributor)
  AND (s.genre_pattern IS NULL OR coalesce(regexp_matches(w.genre, s.genre_pattern, 'i'), false))"""
KPIS_PER_SELECTION = q(f"""SELECT s.selection_id, coalesce(k.records, 0) AS records,
    coalesce(k.total_revenue, 0) AS total_revenue, coalesce(k.unique_movies, 0) AS unique_movies,
    k.avg_theaters, k.avg_rating, coalesce(k.enrichment_rate, 0) AS enrichment_rate
  FROM dashboard_selections s LEFT JOIN (
    SELECT s.selection_id, count(*) AS records,
      CAST(coalesce(sum(w.revenue), 0) AS BIGINT) AS total_revenue,
      count(DISTINCT w._sk_movie) AS unique_movies, avg(w.theaters) AS avg_theaters,
      avg(w.imdb_rating) AS avg_rating, 100.0 * sum(w.is_enriched) / count(*) AS enrichment_rate
    {_SELECTED} GROUP BY s.selection_id) k USING (selection_id)""")
TOP_DISTRIBUTORS_PER_SELECTION = q(f"""SELECT selection_id, CAST(rank AS INTEGER) AS rank,
    distributor, revenue FROM (
  SELECT selection_id, distributor, revenue, row_number() OVER (PARTITION BY selection_id
      ORDER BY revenue DESC, distributor) AS rank FROM (
    SELECT s.selection_id, w.distributor, CAST(coalesce(sum(w.revenue), 0) AS BIGINT) AS revenue
    {_SELECTED} AND w.distributor IS NOT NULL GROUP BY ALL)) WHERE rank <= 10""")
DISTRIBUTOR_MONTHLY_REVENUE = q("""SELECT distributor, year, month,
    CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue, count(DISTINCT _sk_movie) AS movies,
    count(*) AS rows FROM wide WHERE distributor IS NOT NULL GROUP BY ALL""")
GENRE_MONTHLY_REVENUE = q("""SELECT genre, year, month,
    CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue, count(*) AS rows
  FROM genre_rows GROUP BY ALL""")
SILVER_REVENUE_CHANGES = q("""SELECT CASE WHEN h.date IS NULL THEN 'insert' ELSE 'update' END
    AS change, s.* FROM silver s LEFT JOIN revenue_history h ON h.date = s.date AND h.title = s.title
  WHERE h.date IS NULL OR s.id IS DISTINCT FROM h.id OR s.revenue IS DISTINCT FROM h.revenue
     OR s.theaters IS DISTINCT FROM h.theaters OR s.distributor IS DISTINCT FROM h.distributor
     OR s._tf_ingestion_time IS DISTINCT FROM h._tf_ingestion_time
     OR s._tf_ingestion_date IS DISTINCT FROM h._tf_ingestion_date""")
QUARANTINE_SUMMARY = q("""SELECT delivery_epoch, reason, count(*) AS rows FROM checked
  WHERE reason IS NOT NULL GROUP BY ALL""")
BRONZE_BATCH_SUMMARY = q("""SELECT _tf_ingestion_time, count(*) AS rows,
    count(DISTINCT (date, title)) AS keys, min(date) AS min_date, max(date) AS max_date,
    count(*) FILTER (WHERE revenue IS NULL) AS null_revenue FROM bronze GROUP BY ALL""")
STREAMING_DAILY_REVENUE = q("""SELECT date, CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue
  FROM silver GROUP BY date""")


METADATA_FETCH_SCHEDULE = q("""SELECT CAST((position - 1) // 1000 + 1 AS INTEGER) AS run, position, title, last_request
  FROM (SELECT title, last_request, row_number() OVER (ORDER BY last_request ASC NULLS FIRST, title) AS position
        FROM (SELECT DISTINCT title FROM bronze) LEFT JOIN (
          SELECT title, max(t) AS last_request FROM (
            SELECT requested_title AS title, run_epoch AS t FROM classified LEFT JOIN cuts USING (run_epoch)
            WHERE cut IS NULL OR request_seq < cut
            UNION ALL SELECT title, _tf_ingestion_time FROM metadata_landed) GROUP BY title) USING (title))""")
SILVER_SNAPSHOT_RETENTION = q(f"""SELECT version, snapshot_epoch, {_utc_date('snapshot_epoch')} AS snapshot_date, rows
  FROM (SELECT *, max(version) OVER () AS newest, max(snapshot_epoch) OVER () AS now FROM (
    SELECT 0 AS version, max(_tf_ingestion_time) AS snapshot_epoch, count(*) AS rows
    FROM revenue_history HAVING count(*) > 0
    UNION ALL
    SELECT row_number() OVER (ORDER BY e), e, (SELECT count(*) FROM (
        SELECT date, title FROM revenue_history UNION SELECT date, title FROM delta WHERE _tf_ingestion_time <= e))
    FROM (SELECT DISTINCT _tf_ingestion_time AS e FROM delta)))
  WHERE version < newest AND snapshot_epoch < now - 30 * 86400""")
REVENUE_PARTITION_REWRITE = q("""SELECT *, substr(date, 1, 7) AS month, coalesce(substr(date, 1, 7) IN (
    SELECT substr(date, 1, 7) FROM delta WHERE _tf_ingestion_date = (SELECT max(_tf_ingestion_date) FROM delta)), false)
    AS rewritten FROM silver""")
DAILY_DELIVERY_MONITOR = q(f"""SELECT day, coalesce(deliveries, 0), coalesce(valid_rows, 0), coalesce(rejected_rows, 0),
    coalesce(new_keys, 0), coalesce(revised_keys, 0), coalesce(unchanged_keys, 0)
  FROM (SELECT strftime(unnest(generate_series(CAST({_utc_date('min(delivery_epoch)')} AS DATE),
          CAST({_utc_date('max(delivery_epoch)')} AS DATE), INTERVAL 1 DAY)), '%Y-%m-%d') AS day FROM revenue_feed)
  LEFT JOIN (SELECT {_utc_date('delivery_epoch')} AS day, count(DISTINCT delivery_epoch) AS deliveries,
               count(*) FILTER (WHERE reason IS NULL) AS valid_rows, count(reason) AS rejected_rows
             FROM checked GROUP BY 1) USING (day)
  LEFT JOIN (
    SELECT day, count(*) FILTER (WHERE b IS NULL) AS new_keys,
           count(*) FILTER (WHERE b IS NOT NULL AND f IS DISTINCT FROM b) AS revised_keys,
           count(*) FILTER (WHERE b IS NOT NULL AND f IS NOT DISTINCT FROM b) AS unchanged_keys
    FROM (SELECT *, lag(f) OVER (PARTITION BY date, title ORDER BY day) AS b FROM (
      SELECT date, title, _tf_ingestion_date AS day,
             concat_ws('|', coalesce(CAST(revenue AS VARCHAR), ''), coalesce(CAST(theaters AS VARCHAR), ''),
                       distributor IS NULL, distributor) AS f
      FROM bronze QUALIFY row_number() OVER (PARTITION BY date, title, _tf_ingestion_date ORDER BY
        _tf_ingestion_time DESC, id DESC, revenue DESC NULLS LAST, theaters DESC NULLS LAST,
        distributor DESC NULLS LAST) = 1))
    GROUP BY day) USING (day)""")
MOVIE_WEEKLY_RUN = q("""SELECT title, CAST(w AS INTEGER) AS run_week, strftime(o + CAST((w - 1) * 7 AS INTEGER), '%Y-%m-%d'),
    revenue, days, perday,
    CASE WHEN lag(w) OVER s = w - 1 AND lag(perday) OVER s > 0 THEN perday / lag(perday) OVER s - 1 END AS change
  FROM (SELECT title, o, (d - o) // 7 + 1 AS w, CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue,
               count(revenue) AS days, sum(revenue) / nullif(count(revenue), 0) AS perday
        FROM (SELECT title, revenue, CAST(date AS DATE) AS d, min(CAST(date AS DATE)) OVER (PARTITION BY title) AS o
              FROM silver) GROUP BY ALL)
  WINDOW s AS (PARTITION BY title ORDER BY w)""")
ANSWERED_TITLE_LINKS = q("""SELECT requested_title, arg_max(t, (run_epoch, request_seq)), arg_max(
      coalesce(i, '<null>'), (run_epoch, request_seq)), max(run_epoch), count(DISTINCT t)
  FROM (SELECT *, json_extract_string(body, '$.Title') AS t, json_extract_string(body, '$.imdbID') AS i FROM kept_accepted)
  WHERE t IS NOT NULL AND requested_title NOT IN (SELECT title FROM silver_meta WHERE title IS NOT NULL)
  GROUP BY requested_title""")
BOX_OFFICE_RECONCILIATION = q("""SELECT title, revenue, days, total, revenue / nullif(total, 0)
  FROM (SELECT title, TRY_CAST(replace(substr(box_office, 2), ',', '') AS BIGINT) AS total FROM movies
        WHERE regexp_full_match(box_office, '\\$([0-9]+|[0-9]{1,3}(,[0-9]{3})+)'))
  JOIN (SELECT title, CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue, count(revenue) AS days
        FROM silver GROUP BY title) USING (title)""")


def oracle_queries() -> dict[str, str]:
    """Job name to the SQL that states its result."""
    return {
        "revenue_rows_typed": REVENUE_ROWS_TYPED,
        "revenue_ingest_quarantine": REVENUE_INGEST_QUARANTINE,
        "bronze_revenue_append": BRONZE_REVENUE,
        "bronze_revenue_stream_append": BRONZE_REVENUE,
        "null_date_rows": NULL_DATE_ROWS,
        "duplicate_revenue_ids": DUPLICATE_REVENUE_IDS,
        "duplicate_title_dates": DUPLICATE_TITLE_DATES,
        "revenue_csv_export": SILVER_REVENUE,
        "late_arriving_rows": LATE_ARRIVING_ROWS,
        "revenue_revision_keys": REVENUE_REVISION_KEYS,
        "pending_title_requests": PENDING_TITLE_REQUESTS,
        "title_key_coverage": TITLE_KEY_COVERAGE,
        "classified_responses": CLASSIFIED_RESPONSES,
        "response_ratings": RESPONSE_RATINGS,
        "accepted_responses": ACCEPTED_RESPONSES,
        "bronze_metadata_append": BRONZE_METADATA_APPEND,
        "bronze_metadata_stream_append": BRONZE_METADATA_APPEND,
        "fetch_run_summary": FETCH_RUN_SUMMARY,
        "persistent_not_found_titles": PERSISTENT_NOT_FOUND_TITLES,
        "silver_revenue_merge": SILVER_REVENUE,
        "silver_revenue_stream_merge": SILVER_REVENUE,
        "batchwise_silver_replay": SILVER_REVENUE,
        "silver_metadata_merge": SILVER_METADATA,
        "silver_metadata_stream_merge": SILVER_METADATA,
        "bronze_delta_scan": BRONZE_DELTA_SCAN,
        "revenue_high_water_mark": REVENUE_HIGH_WATER_MARK,
        "revenue_dedup_stats": REVENUE_DEDUP_STATS,
        "revenue_merge_stats": REVENUE_MERGE_STATS,
        "metadata_json_roundtrip": SILVER_METADATA,
        "movie_attribute_history": MOVIE_ATTRIBUTE_HISTORY,
        "fact_revenues_build": FACT_REVENUES,
        "dim_movies_build": DIM_MOVIES,
        "dim_distributor_build": DIM_DISTRIBUTOR,
        "revenue_wide_view": REVENUE_WIDE_VIEW,
        "daily_refresh": FACT_REVENUES,
        "top_distributors_entry": TOP_DISTRIBUTORS_BY_REVENUE,
        "gold_table_counts": GOLD_TABLE_COUNTS,
        "fact_join_audit": FACT_JOIN_AUDIT,
        "orphan_fact_rows": ORPHAN_FACT_ROWS,
        "multi_distributor_titles": MULTI_DISTRIBUTOR_TITLES,
        "title_day_coverage": TITLE_DAY_COVERAGE,
        "kpi_summary": KPI_SUMMARY,
        "formatted_kpis": FORMATTED_KPIS,
        "daily_revenue": DAILY_REVENUE,
        "monthly_revenue": MONTHLY_REVENUE,
        "weekday_revenue": WEEKDAY_REVENUE,
        "date_bounds": DATE_BOUNDS,
        "distributor_options": DISTRIBUTOR_OPTIONS,
        "genre_options": GENRE_OPTIONS,
        "rating_vs_revenue": RATING_VS_REVENUE,
        "filtered_wide_rows": FILTERED_WIDE_ROWS,
        "sample_rows": SAMPLE_ROWS,
        "genre_rows": GENRE_ROWS,
        "top_genres_by_revenue": TOP_GENRES_BY_REVENUE,
        "top_genres_by_rating": TOP_GENRES_BY_RATING,
        "genre_distribution": GENRE_DISTRIBUTION,
        "top_distributors_by_revenue": TOP_DISTRIBUTORS_BY_REVENUE,
        "top_distributors_by_movies": TOP_DISTRIBUTORS_BY_MOVIES,
        "distributor_market_share": DISTRIBUTOR_MARKET_SHARE,
        "top_movies_by_revenue": TOP_MOVIES_BY_REVENUE,
        "top_movies_by_rating": TOP_MOVIES_BY_RATING,
        "filtered_completeness": FILTERED_COMPLETENESS,
        "enrichment_coverage": ENRICHMENT_COVERAGE,
        "kpis_per_selection": KPIS_PER_SELECTION,
        "top_distributors_per_selection": TOP_DISTRIBUTORS_PER_SELECTION,
        "distributor_monthly_revenue": DISTRIBUTOR_MONTHLY_REVENUE,
        "genre_monthly_revenue": GENRE_MONTHLY_REVENUE,
        "silver_revenue_changes": SILVER_REVENUE_CHANGES,
        "quarantine_summary": QUARANTINE_SUMMARY,
        "bronze_batch_summary": BRONZE_BATCH_SUMMARY,
        "streaming_daily_revenue": STREAMING_DAILY_REVENUE,
        "revenue_csv_load": BRONZE_REVENUE,
        "metadata_fetch_schedule": METADATA_FETCH_SCHEDULE,
        "silver_snapshot_retention": SILVER_SNAPSHOT_RETENTION,
        "revenue_partition_rewrite": REVENUE_PARTITION_REWRITE,
        "daily_delivery_monitor": DAILY_DELIVERY_MONITOR,
        "movie_weekly_run": MOVIE_WEEKLY_RUN,
        "answered_title_links": ANSWERED_TITLE_LINKS,
        "box_office_reconciliation": BOX_OFFICE_RECONCILIATION,
    }
