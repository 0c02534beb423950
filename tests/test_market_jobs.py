"""Market and upkeep jobs against reference SQL, plain Python and hand-worked rows."""

import itertools
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from compare import assert_same_rows, rows_of_duck, rows_of_spark
from conftest import data_root
from lokerflow.jobs import extract_jobs, market_jobs as M
from lokerflow.operators import categories, market

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return os.path.join(data_root(), request.param)


def stored(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, name + ".parquet"))


@pytest.mark.parametrize("name", ["vacancy_spells", "place_unknown_provinces"])
def test_equals_reference_sql(spark, duck, folder, name):
    got = rows_of_spark(getattr(M, name)(spark, folder))
    assert_same_rows(got, rows_of_duck(duck(folder), getattr(M, name.upper() + "_SQL")), name)


def test_skill_gap(spark, folder):
    def words(text):
        return set(re.sub("[^a-z]+", " ", (text or "").lower()).split())

    asked = Counter(w for r in stored(spark, folder, "skill_requests").collect() for w in words(r["skills"]))
    offered = Counter(w for r in stored(spark, folder, "posting_history").collect() for w in words(r["qualifications"]))
    found = {r["word"]: (r["request_count"], r["posting_count"]) for r in M.skill_gap(spark, folder).collect()}
    assert found == {w: (n, offered[w]) for w, n in asked.items()}


def test_company_names(spark, folder):
    names = Counter(r["company"] for r in stored(spark, folder, "posting_history").collect() if r["company"] is not None)
    plain = {n: " ".join(n.lower().split()) for n in names}
    totals = Counter()
    for name, n in names.items():
        totals[plain[name]] += n
    found = M.company_name_variants(spark, folder).collect()
    assert {r["company"]: r["row_count"] for r in found} == names
    for r in found:
        assert r["company_rows"] == totals[plain[r["company"]]]
        assert plain[r["main_name"]] == plain[r["company"]]
        assert names[r["main_name"]] == max(names[n] for n in names if plain[n] == plain[r["company"]])


def test_salary_texts(spark):
    expected = {"Rp 4,5 jt – Rp 7 jt": 5_750_000, "Rp 5.000.000 per month": 5_000_000, "rp 60,000,000 PER YEAR": 5_000_000,
                "Rp 200.000 per day": None, "Rp 1 – 2 – 3 jt": None, "Kompetitif": None, "$ 500 or Rp 5 jt": None,
                "Rp 4.250.000": 4_250_000, "Rp": None, None: None, "Rp 1.5.0": None}
    rows = spark.createDataFrame([(s,) for s in expected], "salary string")
    assert {r[0]: r[1] for r in rows.select("salary", market.monthly_salary("salary")).collect()} == expected


def test_salary_benchmark_is_ordered(spark, folder):
    found = M.salary_benchmark(spark, folder).collect()
    assert found and all(r["offers"] > 0 and r["lowest"] <= r["median"] <= r["highest"] for r in found)


def test_repaired_table_holds_each_posting_once(spark, folder, tmp_path):
    before = stored(spark, folder, "posting_history")
    after = M.repair_postings_table(spark, folder, str(tmp_path))
    keys = [(r["job_titles"], r["company"]) for r in after.collect()]
    assert len(keys) == len(set(keys)) == before.select("job_titles", "company").distinct().count()
    removed = [p for p in os.listdir(tmp_path) if p.startswith("removed")]
    assert spark.read.parquet(str(tmp_path / removed[0])).count() + len(keys) == before.count()
    assert after.groupBy("prov").agg({"lat": "min", "*": "count"}).count() == after.select("prov", "lat", "long").distinct().count()


def test_stored_postings_take_their_last_scrape(spark, folder, tmp_path):
    """Every row against all scrapes of its pair, in plain Python; a second run changes nothing."""
    from lokerflow.operators import cleaning as C, repairs
    from lokerflow.schemas import POSTING_COLUMNS
    history, staged, geo = (stored(spark, folder, n) for n in ("posting_history", "staged_postings", "province_geo"))
    parsed = C.parse_staged(C.nulls_from_tokens(staged)).where("NOT is_noise").withColumn(
        "posting_date", market.P.scrape_timestamp("scraped_at"))  # keeps the time through the last step
    scrapes = defaultdict(list)
    for r in C.finish_postings(C.attach_geo(parsed, geo)).collect():
        if r["posting_date"] and r["job_titles"] is not None and r["company"] is not None:
            scrapes[r["job_titles"], r["company"]].append(r)
    fixed = ("job_titles", "company", "posting_date")

    def options(row):
        """What a stored row may become."""
        some = scrapes.get((row["job_titles"], row["company"]), [])
        last = max((r["posting_date"] for r in some), default=None)
        if last is None or (row["posting_date"] and last.date() <= row["posting_date"]):
            return {tuple(row)}
        return {tuple(row[c] if c in fixed else r[c] for c in POSTING_COLUMNS) for r in some if r["posting_date"] == last}

    before = history.select(*POSTING_COLUMNS)
    done = repairs.update_postings(before, staged, geo, str(tmp_path))
    after = M.read_postings(spark, done.postings_path)
    left = Counter(map(tuple, after.collect()))
    changed = 0
    for row in before.collect():
        new = next(o for o in options(row) if left[o])
        left[new] -= 1
        changed += new != tuple(row)
    assert not +left and changed == spark.read.parquet(done.replaced_path).count()
    assert changed or folder.endswith("sf0.001")
    again = repairs.update_postings(after, staged, geo, str(tmp_path))
    assert spark.read.parquet(again.replaced_path).isEmpty()


def test_suggested_categories(spark):
    folder = os.path.join(data_root(), "sf0.01")
    rows = M.suggest_categories(spark, folder).collect()
    assert len(rows) == stored(spark, folder, "posting_history").count()
    known = [r for r in rows if r["classification"]]
    common = Counter(r["classification"] for r in known).most_common(1)[0][1]
    wrong = sum(r["suggested"] != r["classification"] for r in known)
    assert wrong <= 0.7 * (len(known) - common)
    assert {r["suggested"] for r in rows} <= {r["classification"] for r in known}


def test_pages_to_fetch(spark, folder):
    pages = stored(spark, folder, "posting_pages").toPandas()
    good = set(pages.url[(pages.http_status == 200) & pages.html.notna()])
    tries = Counter(pages.url)
    cards = [(r["link"], r["n"]) for r in extract_jobs.X.card_links(extract_jobs.X.job_cards(
        stored(spark, folder, "posting_pages").where("url LIKE '%sortmode=ListedDate%' AND html IS NOT NULL")))
        .groupBy("link").count().withColumnRenamed("count", "n").collect()]
    found = {r["link"]: (r["card_count"], r["failed_fetches"]) for r in
             extract_jobs.detail_pages_to_fetch(spark, folder).collect()}
    assert found == {link: (n, tries[link]) for link, n in cards if link not in good}


def test_suggestions_ignore_the_pair_s_own_category(spark):
    """Giving a pair another category, new or known, changes other suggestions at most, never its own."""
    from lokerflow.operators.categories import suggest_categories
    rng = random.Random(2)
    words = {"IT": ["data", "engineer", "web"], "Sales": ["sales", "toko"], "HR": ["staff", "people", "data"]}
    rows = [(" ".join(rng.choices(words[c], k=2)), f"PT {rng.randrange(9)}", c) for c in rng.choices(list(words), k=60)]
    rows += [(None, "PT 1", "IT"), ("unheard", None, "HR"), ("", "PT 2", None)]

    def suggested(table):
        made = spark.createDataFrame(table, "job_titles string, company string, classification string")
        found = {}
        for r in suggest_categories(made).collect():
            assert found.setdefault((r["job_titles"], r["company"]), r["suggested"]) == r["suggested"]
        return found

    before = suggested(rows)
    for pair in [rows[0][:2], rows[7][:2], (None, "PT 1"), ("unheard", None)]:
        for other in ("ONLY-HERE", "Sales", None):
            assert suggested([(*r[:2], other if r[:2] == pair else r[2]) for r in rows])[pair] == before[pair]
    assert suggested([("a", "b", None), ("c", "d", "")]) == {("a", "b"): None, ("c", "d"): None}
    assert suggested([("a", "b", "IT"), ("c", "d", None)]) == {("a", "b"): "IT", ("c", "d"): "IT"}


def test_vacancy_survival(spark, folder):
    """Against a plain product over the spells of each category."""
    staged = stored(spark, folder, "staged_postings")
    first = min(r[0] for r in staged.select(market.scrape_day("scraped_at")).collect() if r[0])
    keyed = staged.withColumn("category", market.P.extract_category("classification"))
    spells = defaultdict(list)
    for r in market.vacancy_spells(keyed, ("job_titles", "company", "category")).collect():
        if r["category"] and r["first_seen"] > first:
            spells[r["category"]].append((r["scrape_days"], r["still_open"]))
    expected = {}
    for category, some in spells.items():
        left = 1.0
        for days in sorted({d for d, open_ in some if not open_}):
            risk, ended = sum(d >= days for d, _ in some), sum(d == days and not open_ for d, open_ in some)
            left *= 1 - ended / risk
            expected[category, days] = (risk, ended, pytest.approx(left))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in M.vacancy_survival(spark, folder).collect()}
    assert found == expected and expected


def test_fair_company_pay(spark, folder):
    staged = stored(spark, folder, "staged_postings")
    pay = defaultdict(list)
    for r in staged.select("job_titles", "company", "salary").distinct().withColumn("m", market.monthly_salary("salary")).collect():
        if r["m"] is not None and r["company"] not in (None, "", "NA"):
            pay[r["company"]].append(r["m"])
    total, groups = sum(map(len, pay.values())), len(pay)
    overall = sum(map(sum, pay.values())) / total
    means = {c: sum(p) / len(p) for c, p in pay.items()}
    s = sum((x - means[c]) ** 2 for c, p in pay.items() for x in p) / (total - groups)
    b = (sum(len(p) * (means[c] - overall) ** 2 for c, p in pay.items()) - (groups - 1) * s) / (
        total - sum(len(p) ** 2 for p in pay.values()) / total)
    b = max(b, 0)
    expected = {c: (len(p), pytest.approx(means[c]), pytest.approx(overall + (means[c] - overall) * b / (b + s / len(p))))
                for c, p in pay.items()}
    assert {r[0]: tuple(r)[1:] for r in M.fair_company_pay(spark, folder).collect()} == expected


def test_fair_pay_of_one_offer_each_and_of_none(spark):
    rows = spark.createDataFrame([("a", "X", "Rp 4 jt"), ("a", "X", "Rp 4 jt"), ("b", "Y", "Rp 6 jt"), ("c", "NA", "Rp 1 jt")],
                                 "job_titles string, company string, salary string")
    found = {tuple(r) for r in market.fair_company_pay(rows).collect()}
    assert found == {("X", 1, 4e6, 4e6), ("Y", 1, 6e6, 6e6)}
    assert market.fair_company_pay(rows.limit(0)).count() == 0


def plain_walk(links, restart=0.15, steps=400):
    nodes = sorted({a for a, _ in links})
    out = {a: sum(w for (x, _), w in links.items() if x == a) for a in nodes}
    shares = {}
    for start in nodes:
        at, spent = {start: 1.0}, defaultdict(float)
        for _ in range(steps):
            for node, p in at.items():
                spent[node] += restart * p
            then = defaultdict(float)
            for (a, b), w in links.items():
                if a in at:
                    then[b] += (1 - restart) * at[a] * w / out[a]
            at = then
        shares |= {(start, b): p for b, p in spent.items() if b != start}
    return shares


def test_related_skills(spark, folder):
    def words(text):
        return set(re.sub("[^a-z]+", " ", (text or "").lower()).split())

    asked = set().union(*(words(r["skills"]) for r in stored(spark, folder, "skill_requests").collect()))
    links = Counter()
    for r in stored(spark, folder, "posting_history").select("qualifications").collect():
        links.update(itertools.permutations(sorted(words(r[0]) & asked), 2))
    found = {tuple(r)[:2]: r["score"] for r in M.related_skills(spark, folder).collect()}
    assert found == pytest.approx(plain_walk(links))


def test_walk_over_several_blocks(spark):
    """A made-up graph of two parts, cut in blocks that it does not fill."""
    from lokerflow.operators.skill_graph import walk_shares
    links = {(a, b): w for x, y, w in [("a", "b", 3), ("b", "c", 1), ("c", "d", 2), ("d", "e", 1), ("f", "g", 5)]
             for a, b in ((x, y), (y, x))}
    table = spark.createDataFrame([(*k, w) for k, w in links.items()], "a string, b string, weight long")
    found = {tuple(r)[:2]: r["score"] for r in walk_shares(table, block=3).collect()}
    assert found == pytest.approx(plain_walk(links)) and ("a", "f") not in found
    assert walk_shares(table.limit(0)).count() == 0


def test_few_categories_do_not_gather_the_postings_in_few_tasks(spark):
    rows = spark.range(2000).selectExpr("concat('job ', id % 50) AS job_titles", "cast(id AS string) AS company",
                                        "concat('category ', id % 3) AS classification")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables too large to be sent to every task
        found = categories.suggest_categories(rows)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange hashpartitioning(category#" not in plan
    assert found.where("suggested IS NOT NULL").count() == 2000
