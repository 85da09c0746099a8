"""Subject classification: apply stored classifier answers, and learn classes from labelled books."""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscan.functions.keys import surrogate_key
from shelfscan.operators import catalog as cat
from shelfscan.operators.common import DEFAULT_NOW, global_rank, now_literal
from shelfscan.operators.extract import newest_category_answers, uncategorized_answers
from shelfscan.plans.common import run_store
from shelfscan.sources.tables import TableStore

CATEGORY_COLUMNS = ["book_id", "udc_code", "udc_name", "categorized_at"]


def categorize_books(store: TableStore, now: datetime.datetime | None = None, run: str | None = None) -> DataFrame:
    """Append one category row per uncategorized book with a usable stored answer; return the rows.

    The default batch id is the category log's row count, which changes only once the
    rows are appended, so a rerun after a stop overwrites instead of duplicating.
    """
    run = run or f"categorize-{store.read('book_categories').count()}"
    books = cat.clean_books(store.read("book_observations"))
    rows = uncategorized_answers(books, store.read("book_categories"), store.read("ai_responses"), now)
    store.write_batch("categorize_books", rows, run)
    result = store.spark.read.parquet(f"{store.output_root}/appends/categorize_books/batch={run}")
    store.append("book_categories", result.select(*CATEGORY_COLUMNS), run)
    return result


def categorize_until_done(store: TableStore, now: datetime.datetime | None = None, run_size: int = 50) -> DataFrame:
    """Classify every uncategorized book with a usable answer, in runs of ``run_size`` books.

    Each book's chosen answer is fixed, so the runs are known at the start: books are
    ranked by id, and run ``i`` holds the ``i``-th slice, stamped ``i`` seconds after
    ``now``. All runs are written together, and no classifiable book remains.
    """
    now = now or DEFAULT_NOW
    batch = f"{store.read('book_categories').count()}-runs"
    books = cat.clean_books(store.read("book_observations"))
    todo = uncategorized_answers(books, store.read("book_categories"), store.read("ai_responses"), now)
    run = F.floor((F.col("rank") - 1) / run_size)
    stamp = F.timestamp_micros(F.unix_micros(now_literal(now)) + run * 1_000_000)
    rows = global_rank(todo.drop("categorized_at"), [F.asc("book_id")]).select(
        "book_id", "udc_code", "udc_name", stamp.alias("categorized_at"), "known_code")
    store.write_batch("categorize_until_done", rows, batch)
    written = store.spark.read.parquet(f"{store.output_root}/appends/categorize_until_done/batch={batch}")
    store.append("book_categories", written.select(*CATEGORY_COLUMNS), batch)
    return written


def labelled_books(books: DataFrame, categories: DataFrame) -> DataFrame:
    """Clean books with a known-code category: the newest category row, then the smallest code."""
    known = categories.where(F.col("udc_code").isin(cat.KNOWN_CODES)).select("book_id", "udc_code", "categorized_at")
    best = known.groupBy("book_id").agg(
        F.max_by("udc_code", F.struct(F.col("categorized_at"), F.negative(F.col("udc_code").cast("int")))).alias("udc_code"))
    keyed = books.select(surrogate_key("title").alias("book_id"), "title", "overview", "keywords")
    return keyed.join(best, "book_id")


def _features_text() -> F.Column:
    return F.concat_ws(" ", F.col("title"), F.coalesce("overview", F.lit("")),
                       F.coalesce(F.array_join("keywords", " "), F.lit("")))


def learn_subject_classes(books: DataFrame, categories: DataFrame, num_features: int = 1 << 18) -> DataFrame:
    """Train a multinomial naive Bayes model on labelled books and predict one class per book.

    Book ids ending in 0 or 1 are held out of training. Predictions cover the held-out
    books and every book with a non-empty overview and no category row.
    """
    spark = books.sparkSession
    books = books.persist()  # read by the label, feature and prediction passes
    labelled = labelled_books(books, categories).withColumn(
        "held_out", F.substring("book_id", -1, 1).isin("0", "1")).persist()
    train = labelled.where(~F.col("held_out"))
    keyed = books.select(surrogate_key("title").alias("book_id"), "title", "overview", "keywords")
    unlabelled = (keyed.where(F.col("overview").isNotNull() & (F.col("overview") != ""))
                  .join(categories.select("book_id"), "book_id", "left_anti")
                  .withColumn("held_out", F.lit(False)))
    targets = labelled.where("held_out").select("book_id", "title", "overview", "keywords", "held_out").unionByName(
        unlabelled.select("book_id", "title", "overview", "keywords", "held_out"))
    labels = StringIndexer(inputCol="udc_code", outputCol="label").fit(train)
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.5),
        IndexToString(inputCol="prediction", outputCol="predicted_code", labels=labels.labels),
    ])
    model = pipeline.fit(labels.transform(train.withColumn("text", _features_text())))
    scored = model.transform(targets.withColumn("text", _features_text()))
    names = cat.subject_classes(spark)
    return (scored.select("book_id", "title", F.col("predicted_code").alias("udc_code"), "held_out")
            .join(F.broadcast(names), "udc_code", "left")
            .select("book_id", "title", "udc_code", "udc_name", "held_out"))


def held_out_accuracy(predictions: DataFrame, books: DataFrame, categories: DataFrame) -> tuple[float, float]:
    """(accuracy on held-out books, share of the most common training label)."""
    labelled = labelled_books(books, categories).withColumn("held_out", F.substring("book_id", -1, 1).isin("0", "1"))
    truth = labelled.select("book_id", F.col("udc_code").alias("truth"), "held_out")
    scored = predictions.where("held_out").join(truth.drop("held_out"), "book_id")
    acc = scored.agg(F.avg((F.col("udc_code") == F.col("truth")).cast("double"))).first()[0] or 0.0
    train = truth.where(~F.col("held_out"))
    counts = train.groupBy("truth").count()
    total = train.count()
    top = counts.agg(F.max("count")).first()[0] or 0
    return float(acc), (top / total if total else 0.0)


def categorize_books_job(spark: SparkSession, root: str) -> DataFrame:
    return categorize_books(run_store(spark, root, "categorize_books"))


def categorize_until_done_job(spark: SparkSession, root: str) -> DataFrame:
    return categorize_until_done(run_store(spark, root, "categorize_until_done"))


def learn_subject_classes_job(spark: SparkSession, root: str) -> DataFrame:
    from shelfscan.sources.tables import read_table

    return learn_subject_classes(cat.load_clean_books(spark, root), read_table(spark, root, "book_categories"))


def _book_tokens(books: DataFrame) -> DataFrame:
    """Distinct lower-case word tokens of each book's title, overview and keywords."""
    text = F.lower(_features_text())
    words = F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 1)
    return books.select("book_id", F.explode(F.array_distinct(words)).alias("token"))


def subject_lexicon(labelled: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Term weights per subject class learned from labelled books.

    weight(term, class) = log P(class | term) − log P(class), with add-``smoothing``
    counts over the classes, so a term pushes a book toward the classes it is
    over-represented in. Counts are partial aggregates; no book's text is collected.
    """
    tokens = _book_tokens(labelled).join(labelled.select("book_id", "udc_code"), "book_id")
    pair = tokens.groupBy("token", "udc_code").agg(F.count(F.lit(1)).alias("n_tc"))
    per_term = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n_t"))
    books_per_class = labelled.groupBy("udc_code").agg(F.count(F.lit(1)).alias("n_c"))
    total = F.sum("n_c").over(Window.partitionBy())
    prior = books_per_class.select("udc_code", F.log(F.col("n_c") / total).alias("log_prior"))
    classes = len(cat.KNOWN_CODES)
    weights = (pair.join(per_term, "token")
               .join(F.broadcast(prior), "udc_code")  # one row per class: nine rows at most
               .select("token", "udc_code",
                       (F.log((F.col("n_tc") + smoothing) / (F.col("n_t") + smoothing * classes))
                        - F.col("log_prior")).alias("weight")))
    return weights


#: A word is common if it makes more than one in so many of all words; so there are fewer common words than that.
COMMON = 10_000


def term_weights(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Each book's words with their weights per class.

    Common words, such as "the" in every book, are looked up where the books are, in a broadcast table of under nine times COMMON
    rows. Only the others are shuffled, and none of those can fill a task.
    """
    total = tokens.count()
    common = tokens.groupBy("token").count().where(F.col("count") * COMMON > total).select("token")
    known = F.broadcast(common.join(lexicon, "token"))
    return (tokens.join(known, "token")
            .unionByName(tokens.join(F.broadcast(common), "token", "left_anti").join(lexicon, "token")))


def classify_subjects(books: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One subject class per book: the class with the highest summed term weight, the
    lowest code on a tie; a book with no lexicon term gets no row."""
    scores = (term_weights(_book_tokens(books), lexicon)
              .groupBy("book_id", "udc_code").agg(F.sum("weight").alias("score")))
    best = scores.groupBy("book_id").agg(
        F.max_by("udc_code", F.struct(F.col("score"), F.negative(F.col("udc_code").cast("int")))).alias("udc_code"))
    names = cat.subject_classes(books.sparkSession)
    return best.join(F.broadcast(names), "udc_code").select("book_id", "udc_code", "udc_name")


def classify_subjects_job(spark: SparkSession, root: str) -> DataFrame:
    """Classify uncategorized books with a lexicon learned from the categorized ones."""
    from shelfscan.operators.gaps import uncategorized_books
    from shelfscan.sources.tables import read_table

    books = cat.load_clean_books(spark, root).persist()
    categories = read_table(spark, root, "book_categories")
    lexicon = subject_lexicon(labelled_books(books, categories))
    todo = uncategorized_books(books, categories).join(
        books.select(surrogate_key("title").alias("book_id"), "keywords"), "book_id")
    return classify_subjects(todo, lexicon).join(todo.select("book_id", "title"), "book_id").select(
        "book_id", "title", "udc_code", "udc_name")
