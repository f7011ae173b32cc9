"""Models beat their baselines on held-out data and produce valid output on edge cases."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from carrel.jobs import JOBS
from carrel.models import rating_bias, text_rating, themes
from carrel.plans.specifications import load_sql_spec
from carrel.sources.store import TableStore
from tests.helpers import make_df, query_duckdb, rows, submit_all

MODEL_JOBS = (
    *(
        "reading_communities",
        "read_next_rank",
        "bias_adjusted_ratings",
        "predict_ratings",
        "predict_late_returns",
    ),
    *(
        "recommend_books",
        "rating_from_text",
        "fill_book_categories",
        "borrower_segments",
        "forecast_loan_demand",
    ),
    "review_themes",
)
BEFORE_CUTOFF = "< DATE '2023-08-01'"


def run_all(spark, input_dir):
    futures = submit_all(
        lambda name: JOBS[name](spark, input_dir).toArrow().to_pandas(), MODEL_JOBS
    )
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def on_sample(spark, sample_dir):
    return run_all(spark, sample_dir)


@pytest.fixture(scope="module")
def on_edge_cases(spark, awkward_dir):
    return run_all(spark, awkward_dir)


def scalar(input_dir, sql):
    return query_duckdb(input_dir, sql)[1][0][0]


def root_mean_square(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_late_return_auc_beats_chance(on_sample):
    labeled = on_sample("predict_late_returns").dropna(subset="ran_late")
    is_late = labeled.ran_late.astype(bool)
    auc = (
        labeled.late_probability.rank()[is_late].mean() - (is_late.sum() + 1) / 2
    ) / (~is_late).sum()
    assert auc >= 0.62


def test_predicted_ratings_beat_mean_baseline(on_sample, sample_dir):
    scored = on_sample("predict_ratings")
    mean = scalar(
        sample_dir, f"SELECT avg(rating) FROM reviews WHERE created_at {BEFORE_CUTOFF}"
    )
    assert root_mean_square(
        scored.predicted_rating - scored.rating
    ) <= 0.9 * root_mean_square(mean - scored.rating)


def test_ratings_from_text_beat_mean_baseline(on_sample):
    scored = on_sample("rating_from_text")
    assert root_mean_square(
        scored.implied_rating - scored.rating
    ) <= 0.85 * scored.rating.std(ddof=0)


def test_category_accuracy_on_held_out_books(on_sample):
    held_out = on_sample("fill_book_categories").dropna(subset="category")
    assert (held_out.category == held_out.predicted_category).mean() >= 0.7


def test_forecast_beats_best_constant_baseline(on_sample):
    daily = on_sample("forecast_loan_demand")
    baseline = daily.groupby("category").actual.transform("mean")
    assert (
        np.square(daily.forecast - daily.actual).sum()
        <= 0.9 * np.square(baseline - daily.actual).sum()
    )


def test_segments_are_compact(on_sample):
    students = on_sample("borrower_segments")
    features = [
        np.log(students.loans_count),
        students.late_loans / students.loans_count,
        students.days_since,
    ]
    points = np.column_stack(
        [(feature - feature.mean()) / feature.std(ddof=0) for feature in features]
    )
    centroids = pd.DataFrame(points).groupby(students.segment).mean().to_numpy()
    distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert (
        len(centroids) == 5
        and (distances.argmin(axis=1) == students.segment).mean() >= 0.95
    )
    assert (
        np.square(points - centroids[students.segment]).sum()
        <= 0.45 * np.square(points).sum()
    )


def query_borrowed(input_dir, condition):
    sql = f"SELECT DISTINCT student_id, book_id FROM ({load_sql_spec('valid_loans')}) WHERE {condition}"
    return set(query_duckdb(input_dir, sql)[1])


def test_recommendations_beat_popularity_baseline(on_sample, sample_dir):
    train, held_out = (
        query_borrowed(sample_dir, f"{negation} borrowed_on {BEFORE_CUTOFF}")
        for negation in ("", "NOT")
    )
    reader_counts = Counter(book for _, book in train)
    popular_books = sorted(reader_counts, key=lambda book: (-reader_counts[book], book))
    baseline = {
        (student, book)
        for student in {student for student, _ in train}
        for book in [book for book in popular_books if (student, book) not in train][
            :10
        ]
    }
    recommended = on_sample("recommend_books")
    assert len(
        held_out & set(zip(recommended.student_id, recommended.book_id))
    ) >= 1.5 * len(held_out & baseline)


def test_every_student_gets_ten_unread_books_when_available(on_edge_cases, awkward_dir):
    borrowed = defaultdict(set)
    for student, book in query_borrowed(awkward_dir, f"borrowed_on {BEFORE_CUTOFF}"):
        borrowed[student].add(book)
    books = {
        book for (book,) in query_duckdb(awkward_dir, "SELECT book_id FROM books")[1]
    }
    by_student = dict(
        list(
            on_edge_cases("recommend_books")
            .sort_values("position")
            .groupby("student_id")
        )
    )
    assert by_student.keys() == borrowed.keys()
    for student, recommended in by_student.items():
        assert list(recommended.position) == list(
            range(1, min(10, len(books - borrowed[student])) + 1)
        )
        assert (
            recommended.book_id.is_unique
            and set(recommended.book_id) <= books - borrowed[student]
        )
        assert recommended.score.is_monotonic_decreasing


def test_communities_have_high_modularity(on_sample, sample_dir):
    members = on_sample("reading_communities")
    community = dict(
        zip(zip(members.member_type, members.member_id), members.community_id)
    )
    edge_labels = [
        (community["student", student], community["book", book])
        for student, book in query_borrowed(sample_dir, "true")
    ]
    student_degrees, book_degrees = (Counter(side) for side in zip(*edge_labels))
    chance_rate = (
        sum(student_degrees[label] * book_degrees[label] for label in student_degrees)
        / len(edge_labels) ** 2
    )
    assert len(community) == len(members)
    assert (
        np.mean(
            [student_label == book_label for student_label, book_label in edge_labels]
        )
        - chance_rate
        >= 0.45
    )


def test_read_next_rank_matches_pagerank_of_consecutive_loans(
    on_edge_cases, awkward_dir
):
    ranks = on_edge_cases("read_next_rank")
    book_index = {book: index for index, book in enumerate(ranks.book_id)}
    lag_expr = (
        "lag(book_id) OVER (PARTITION BY student_id ORDER BY borrowed_on, loan_id)"
    )
    _, edges = query_duckdb(
        awkward_dir,
        f"SELECT {lag_expr} AS a, book_id FROM ({load_sql_spec('valid_loans')}) QUALIFY a <> book_id",
    )
    weights = np.zeros((len(book_index), len(book_index)))
    for source, target in edges:
        weights[book_index[target], book_index[source]] += 1
    assert list(ranks.in_weight) == list(weights.sum(axis=1))
    weights[:, weights.sum(axis=0) == 0] = 1
    expected = np.linalg.solve(
        np.eye(len(book_index)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(book_index), 0.15 / len(book_index)),
    )
    assert list(ranks.score) == pytest.approx(expected, rel=1e-3)


@pytest.mark.parametrize(
    ("name", "column", "lowest", "highest", "scored_rows"),
    [
        (
            "predict_late_returns",
            "late_probability",
            0,
            1,
            f"loans WHERE NOT borrowed_on {BEFORE_CUTOFF}",
        ),
        (
            "predict_ratings",
            "predicted_rating",
            1,
            5,
            f"reviews WHERE NOT created_at {BEFORE_CUTOFF}",
        ),
        (
            "rating_from_text",
            "implied_rating",
            1,
            5,
            f"reviews WHERE NOT created_at {BEFORE_CUTOFF} AND len(text) > 1",
        ),
        (
            "bias_adjusted_ratings",
            "adjusted_rating",
            1,
            5,
            "(SELECT DISTINCT book_id FROM reviews)",
        ),
        (
            "borrower_segments",
            "segment",
            0,
            4,
            "students SEMI JOIN loans USING (student_id)",
        ),
        (
            "forecast_loan_demand",
            "forecast",
            0,
            100,
            "range(184), (SELECT DISTINCT category FROM books WHERE category >= '')",
        ),
    ],
)
def test_every_row_gets_a_prediction_in_range(
    on_edge_cases, awkward_dir, name, column, lowest, highest, scored_rows
):
    predictions = on_edge_cases(name)[column]
    assert len(predictions) == scalar(
        awkward_dir, f"SELECT count(*) FROM {scored_rows}"
    )
    assert predictions.between(lowest, highest).all()


def test_effects_match_ridge_solution_on_skewed_data(spark):
    rng = random.Random(11)
    samples = [
        (rng.randrange(30), rng.randrange(20), rng.randint(1, 5)) for _ in range(300)
    ]
    samples += [(0, 0, 5)] * 20_000 + [(1, 1, 2)] * 5_000
    design = np.zeros((len(samples), 50))
    for index, (book, reviewer, _) in enumerate(samples):
        design[index, [book, 30 + reviewer]] = 1
    ratings = np.array([rating for *_, rating in samples])
    expected = np.linalg.solve(
        design.T @ design + 5 * np.eye(50), design.T @ (ratings - ratings.mean())
    )

    reviews = [(str(book), str(reviewer), rating) for book, reviewer, rating in samples]
    effects = rating_bias.fit_effects(
        make_df(spark, "book_id string, reviewer string, rating int", reviews)
    )
    book_effects = dict(rows(effects.books, "book_id", "book_effect"))
    reviewer_effects = dict(rows(effects.reviewers))
    actual = [book_effects[str(key)] for key in range(30)] + [
        reviewer_effects[str(key)] for key in range(20)
    ]
    assert actual == pytest.approx(expected, abs=2e-4)


def make_synthetic_reviews(*text_rating_pairs, books=20):
    """Build synthetic review rows, repeating the given (text, rating) pairs for each book."""
    records = [
        (str(book), *review) for book in range(books) for review in text_rating_pairs
    ]
    return [
        (f"{key:024x}", book, "reader", text, rating, datetime(2023, 1, 1))
        for key, (book, text, rating) in enumerate(records)
    ]


def test_saved_text_model_scores_from_tokens_only(spark, tmp_path):
    training = make_synthetic_reviews(("a superb book", 5), ("a dull book", 1))
    text_rating.train(
        make_df(spark, "reviews", training), TableStore(spark, str(tmp_path))
    )
    texts = ["Superb!", "SUPERB", "dull", "unheard of", "filler " * 5000 + "dull"]
    scored = text_rating.score(
        make_df(
            spark,
            "reviews",
            make_synthetic_reviews(*((text, 3) for text in texts), books=1),
        ),
        TableStore(spark, str(tmp_path)),
    )
    positive, uppercase, negative, unseen, long_negative = (
        rating for (rating,) in rows(scored.orderBy("review_id"), "implied_rating")
    )
    assert (
        positive == uppercase > 4 and unseen == 3 and max(negative, long_negative) < 2
    )


def test_themes_pair_opinions_with_their_subjects(spark):
    opinions = [
        ("I found the index superb.", 5),
        ("Superb index!", 5),
        ("I found the ending dull.", 1),
        ("Dull ending", 1),
    ]
    without_opinion = [
        ("The index.", 1),
        ("The index.", 1),
        ("The ending.", 5),
        ("The ending.", 5),
        ("", 3),
    ]
    # As in real reviews, a filler phrase appears across more books than any single subject does.
    filler_reviews = [
        (f"p{key}", str(key), "reader", "I found it.", 3) for key in range(40)
    ]
    both_subjects = [("The index and the ending were dull.", 1)]
    reviews = make_df(
        spark,
        "reviews",
        make_synthetic_reviews(*opinions, *both_subjects, *without_opinion)
        + filler_reviews,
    )
    themes_df = themes.review_themes(reviews, make_df(spark, "books", [(3, "Tides")]))
    assert sorted(
        rows(themes_df, "title", "theme", "praise", "complaints", "tone")
    ) == [
        ("Tides", "ending", 0, 3, "complaint"),
        ("Tides", "index", 2, 1, "praise"),
    ]


def test_themes_exclude_filler_words(on_sample):
    actual = set(on_sample("review_themes").theme)
    assert {"index", "pacing", "ending"} <= actual
    assert not actual & {
        "overall",
        "word",
        "très",
        "found",
        "felt",
        "rather",
        "called",
        "part",
        "decent",
    }
