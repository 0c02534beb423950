"""What the staged and stored postings say about the job market."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import parsing as P
from ..schemas import POSTING_KEY

# A number with its separators, and the word for a million behind it.
SALARY_NUMBER = r"(?iU)([0-9]+(?:[.,][0-9]+)*)(\s*jt\b)?"


def words_of(text: str) -> Column:
    """Distinct words of a cleaned text; none for NULL."""
    return F.array_distinct(F.filter(F.split(P.clean_text(text), " "), lambda w: w != ""))


def skill_gap(requests: DataFrame, postings: DataFrame) -> DataFrame:
    """Requests and postings per requested word: ``(word, request_count, posting_count)``."""
    asked = (requests.select(F.explode(words_of("skills")).alias("word"))
             .groupBy("word").agg(F.count(F.lit(1)).alias("request_count")))
    # Many postings share a text, so texts are counted before they are split.
    texts = postings.groupBy("qualifications").agg(F.count(F.lit(1)).alias("rows"))
    offered = (texts.select(F.explode(words_of("qualifications")).alias("word"), "rows")
               .groupBy("word").agg(F.sum("rows").alias("posting_count")))
    return asked.join(offered, "word", "left").select(
        "word", "request_count", F.coalesce("posting_count", F.lit(0)).cast("long").alias("posting_count"))


def scrape_day(scraped_at: str) -> Column:
    """The date in the first ten characters of a scrape time; NULL if there is none."""
    day = F.substring(scraped_at, 1, 10)
    return F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), day.try_cast("date"))


def vacancy_spells(staged: DataFrame, keys: tuple[str, ...] = tuple(POSTING_KEY)) -> DataFrame:
    """Unbroken stays of each vacancy on the board, in scrape days.

    Days without any scrape are no gaps: days are numbered over the whole
    table, and a spell is a run of successive numbers.  NULL keys are equal.
    """
    seen = staged.select(*keys, scrape_day("scraped_at").alias("day")).where("day IS NOT NULL").distinct()
    # One row per scrape day, so a single window over them stays small.
    days = seen.select("day").distinct().select(
        "day", F.row_number().over(Window.orderBy("day")).alias("number"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("last_number"))
    by_key = Window.partitionBy(*keys)
    runs = seen.join(days, "day").withColumn("run", F.col("number") - F.row_number().over(by_key.orderBy("day")))
    spells = runs.groupBy(*keys, "run").agg(
        F.min("day").alias("first_seen"), F.max("day").alias("last_seen"), F.count(F.lit(1)).alias("scrape_days"),
        (F.max("number") == F.max("last_number")).alias("still_open"))
    return spells.withColumn("spell_no", F.row_number().over(by_key.orderBy("first_seen"))).select(
        *keys, "spell_no", "first_seen", "last_seen", "scrape_days", "still_open")


def monthly_salary(salary: str) -> Column:
    """Mean of the one or two rupiah amounts in a salary text, per month; NULL for anything else.

    A separator before exactly three digits groups thousands, any other marks
    decimals; ``jt`` means million.
    """
    text = F.col(salary)
    found = F.regexp_extract_all(text, F.lit(SALARY_NUMBER), F.lit(0))

    def amount(part: Column) -> Column:
        digits = F.regexp_extract(part, SALARY_NUMBER, 1)
        plain = F.regexp_replace(digits, r"[.,](?=[0-9]{3}(?![0-9]))", "")
        value = F.replace(plain, F.lit(","), F.lit(".")).try_cast("double")
        return value * F.when(part.rlike("(?i)jt$"), 1e6).otherwise(1.0)

    amounts = F.transform(found, amount)
    total = F.aggregate(amounts, F.lit(0.0), lambda a, b: a + b)
    counts = text.rlike("(?i)rp") & F.size(amounts).between(1, 2) & ~text.rlike(r"(?i)per day|per hour|\$")
    return F.when(counts, total / F.size(amounts) / F.when(text.rlike("(?i)per year"), 12).otherwise(1))


def salary_benchmark(staged: DataFrame) -> DataFrame:
    """Lowest, median and highest monthly salary per category, over distinct offers with a readable salary."""
    offers = (staged.where("salary IS NOT NULL")
              .select("job_titles", "company", P.extract_category("classification").alias("category"), "salary")
              .where("category <> ''").distinct().withColumn("monthly", monthly_salary("salary"))
              .where("monthly IS NOT NULL"))
    return offers.groupBy("category").agg(
        F.count(F.lit(1)).alias("offers"), F.min("monthly").alias("lowest"), F.median("monthly").alias("median"),
        F.max("monthly").alias("highest"))


def vacancy_survival(staged: DataFrame) -> DataFrame:
    """Per category, the share of vacancies listed for longer than each number of scrape days.

    A product-limit (Kaplan-Meier) estimate: vacancies that are still open count as
    listed for at least as long as so far.  Stays that include the first scrape day have no known
    beginning and are left out.  Returns ``(category, scrape_days, at_risk, ended, still_listed)`` for
    the numbers of days after which some vacancy ended.
    """
    spells = vacancy_spells(staged.withColumn("category", P.extract_category("classification")), (*POSTING_KEY, "category"))
    first_day = staged.agg(F.min(scrape_day("scraped_at"))).scalar()
    lasted = (spells.where((F.col("category") != "") & (F.col("first_seen") > first_day))
              .groupBy("category", "scrape_days").agg(
                  F.count(F.lit(1)).alias("spells"), F.count_if(~F.col("still_open")).alias("ended")))
    # At most a row per category and number of scrape days is left.
    longest_first = Window.partitionBy("category").orderBy(F.desc("scrape_days"))
    shortest_first = Window.partitionBy("category").orderBy("scrape_days")
    return (lasted.withColumn("at_risk", F.sum("spells").over(longest_first)).where("ended > 0")
            .withColumn("still_listed", F.product(1 - F.col("ended") / F.col("at_risk")).over(shortest_first))
            .select("category", "scrape_days", "at_risk", "ended", "still_listed"))


def fair_company_pay(staged: DataFrame) -> DataFrame:
    """Mean monthly salary per company, and the same drawn towards the overall mean where it rests on few offers.

    How far it is drawn follows from how much offers differ within companies and how
    much companies differ (both estimated from all offers).
    Returns ``(company, offers, mean_salary, fair_salary)``.
    """
    offers = (staged.where("salary IS NOT NULL").select("job_titles", "company", "salary").distinct()
              .where(~F.col("company").isin("", "NA")).withColumn("monthly", monthly_salary("salary"))
              .where("monthly IS NOT NULL"))
    companies = offers.groupBy("company").agg(
        F.count(F.lit(1)).alias("offers"), F.avg("monthly").alias("mean_salary"),
        (F.var_pop("monthly") * F.count(F.lit(1))).alias("within"))
    n, m = F.col("offers").cast("double"), F.col("mean_salary")
    overall = companies.agg((F.sum(n * m) / F.sum(n))).scalar()

    def ratio(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a, b), F.lit(0.0))

    spread = companies.agg(
        ratio(F.sum("within"), F.sum(n) - F.count(F.lit(1))).alias("s"), F.sum(n * (m - overall) ** 2).alias("between"),
        (F.count(F.lit(1)) - 1).alias("others"), (F.sum(n) - ratio(F.sum(n * n), F.sum(n))).alias("weight"))
    parts = spread.select(F.struct("s", F.greatest(
        F.lit(0.0), ratio(F.col("between") - F.col("others") * F.col("s"), F.col("weight"))).alias("b"))).scalar()
    s, b = parts["s"], parts["b"]
    return companies.select("company", "offers", "mean_salary",
                            (overall + (m - overall) * ratio(b, b + s / n)).alias("fair_salary"))
