"""Generate a small synthetic source dataset with frequent data quality issues.

IDs and values have low cardinality, so duplicates, conflicts and ties are common. The review
comments and malformed dates are synthetic test data.
"""

import random
from datetime import datetime, timedelta

STATUSES = ["delivered"] * 12 + ["Delivered", " delivered"]
STATUSES += ["shipped", "canceled", "unavailable", " "]
STATES = ["AA", "AA", "AA", "BB", "CC", "aa", "BB "]
CITIES = ["São Tomé", "São Tomé", "SAO  TOME ", "sao tome", "Porto", "porto", ""]
ZIPS = [
    "01000",
    "1000",
    "02000",
    "03000",
    "04000",
    "05000",
    "06000",
    "07000",
    "08000",
    "09000",
]
CATEGORIES = [
    "casa",
    "casa",
    "jogos",
    "livros",
    "moda",
    "som",
    "CASA",
    "sem_nome",
    "raro",
]
BAD_DATES = ["", "soon", "2023-02-30 10:00:00", "2023-05-01", "2023-05-01T10:00:00"]
WORDS = [
    "ótimo",
    "ÓTIMO",
    "otimo",
    "péssimo",
    "não",
    "atraso",
    "ok",
    "N/A",
    "😀",
    "a1b",
]
SEPARATORS = [" ", " ", ", ", "\n", "\r\n", '"', "\\", "\t"]
TRANSLATIONS = [
    ("casa", "home"),
    ("casa", "home"),
    ("jogos", "toys"),
    ("jogos", "games"),
    ("livros", "books"),
    ("moda", "home"),
    ("som", None),
    ("som", "audio"),
    ("sem_nome", None),
    (None, "nothing"),
]


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all nine source tables. The output is deterministic for a given seed."""
    rng = random.Random(seed)

    def generate_id(prefix: str, cardinality: int) -> str:
        return f"{prefix}{rng.randrange(cardinality)}"

    def format_messy_timestamp(ts: datetime) -> str:
        unpadded = f"{ts.year}-{ts.month}-{ts.day} {ts.hour}:0:0"
        return rng.choice(
            [str(ts)] * 12 + [unpadded, f"{ts}.5 h", rng.choice(BAD_DATES)]
        )

    def generate_timestamp() -> datetime:
        start = rng.choice(
            [datetime(2023, 3, 5), datetime(2023, 6, 10), datetime(2023, 10, 25)]
        )
        return start + timedelta(hours=rng.randrange(30 * 24))

    def generate_order(number: int) -> tuple:
        purchased_at = generate_timestamp()
        event_times = [
            purchased_at + timedelta(hours=rng.randrange(-9, 24 * days))
            for days in (1, 5, 20, 15)
        ]
        return (
            f"o{number}",
            generate_id("c", 90),
            rng.choice(STATUSES),
            *map(format_messy_timestamp, [purchased_at, *event_times]),
        )

    def generate_item() -> tuple:
        price = rng.choice([10, 10, 10, 10.01, 12.5, 30, 30.03, 3.33, 0, -5, 999.99])
        foreign_keys = (generate_id("p", rng.choice([8, 45])), generate_id("s", 16))
        order_id = generate_id("o", rng.choice([3, 130, 130, 130]))
        return (
            order_id,
            rng.randint(1, 3),
            *foreign_keys,
            format_messy_timestamp(generate_timestamp()),
            price,
            rng.randrange(9),
        )

    def generate_payment() -> tuple:
        payment_type = rng.choice(["credit_card", "boleto", "voucher", "VOUCHER"])
        value = rng.choice([10, 12, 15.01, 20.5, 0, -3.25])
        return (
            generate_id("o", 130),
            rng.randint(1, 2),
            payment_type,
            rng.randrange(4),
            value,
        )

    def generate_review() -> tuple:
        words = rng.choices(WORDS, k=rng.randrange(5))
        message = "".join(word + rng.choice(SEPARATORS) for word in words)
        score = rng.choice([1, 1, 2, 3, 4, 5, 5, 0, -1])
        timestamps = (
            format_messy_timestamp(generate_timestamp()),
            format_messy_timestamp(generate_timestamp()),
        )
        return (
            generate_id("r", 150),
            generate_id("o", 130),
            score,
            rng.choice(WORDS),
            message,
            *timestamps,
        )

    def generate_address() -> tuple:
        return rng.choice([*ZIPS, "99999"]), rng.choice(CITIES), rng.choice(STATES)

    def generate_product() -> tuple:
        numeric_attributes = rng.choices([0, -1, 2, 30, 500, 1200], k=7)
        return (generate_id("p", 42), rng.choice(CATEGORIES), *numeric_attributes)

    def generate_geolocation() -> tuple:
        zip_index = rng.randrange(len(ZIPS))
        valid_coords = (
            -20 + zip_index * 0.17 + rng.random() / 9,
            -45 + zip_index % 3 * 1.9 + rng.random() / 9,
        )
        lat, lng = rng.choice([valid_coords] * 8 + [(0, 0), (-120, -20), (20, 181)])
        return (
            ZIPS[zip_index],
            round(lat, 8),
            round(lng, 8),
            rng.choice(CITIES),
            rng.choice(STATES),
        )

    def add_nulls_and_duplicates(rows: list[tuple]) -> list[tuple]:
        with_nulls = [
            tuple(None if rng.random() < 0.05 else value for value in row)
            for row in rows
        ]
        with_duplicates = with_nulls + rng.choices(with_nulls, k=len(with_nulls) // 8)
        return rng.sample(with_duplicates, len(with_duplicates))

    return {
        "shop_orders": add_nulls_and_duplicates(
            [generate_order(number) for number in [*range(120), *range(25)]]
        ),
        "order_items": add_nulls_and_duplicates([generate_item() for _ in range(400)]),
        "order_payments": add_nulls_and_duplicates(
            [generate_payment() for _ in range(200)]
        ),
        "order_reviews": add_nulls_and_duplicates(
            [generate_review() for _ in range(200)]
        ),
        "customers": add_nulls_and_duplicates(
            [
                (generate_id("c", 85), generate_id("b", 40), *generate_address())
                for _ in range(150)
            ]
        ),
        "sellers": add_nulls_and_duplicates(
            [(generate_id("s", 14), *generate_address()) for _ in range(25)]
        ),
        "products": add_nulls_and_duplicates([generate_product() for _ in range(80)]),
        "geolocation": add_nulls_and_duplicates(
            [generate_geolocation() for _ in range(90)]
        ),
        "product_category_name_translation": TRANSLATIONS,
    }
