"""A small dataset of edge cases that commonly break reports.

Covers ties, half-way rounding, customer and product skew, an order with many lines, missing months, dates outside
the calendar, orphaned foreign keys, misspelled codes, and duplicate, late or incomplete messages. All names,
including the corrupted ones, are synthetic.
"""

import random
import unicodedata
from datetime import date, timedelta

from tests.rows import customer, line, message, order, product, seller

_CATEGORIES = ["Útiles", "Verdulería", "útiles", "Lácteos", "Limpieza", ""]
_SHOP_TYPES = [
    "Kiosco",
    "Almacén",
    "Autoservicio",
    "Supermercado",
    "Distribuidor",
    "ALMACEN",
    "Kiosco ",
]
_TOWNS = [
    "Peñón Alto",
    "PENON ALTO",
    "Peñón Alto ",
    unicodedata.normalize("NFD", "Peñón Alto"),
    "Vado, El",
]
_NAMES = [
    "Despensa Ñandú",
    "despensa nandu",
    unicodedata.normalize("NFD", "DESPENSA ÑANDÚ"),
    "  Despensa   Ñandú ",
    "Despensa Ñadú",
    "Despensa Ñadús",
    "Despensa Ñandú 🛒",
    "Despensa Ñandú 山",
    'Casa "O\'Río" \\ Hnos., S.A.',
    "",
    "a",
]
_FIRST_ORDER_ID = 5_000_000_000


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for all eight tables."""
    rng = random.Random(7)
    orders = _orders(rng)
    lines = _lines(rng, orders)
    return {
        "dim_vendedor": [
            seller(seller_id, nombre=f"Vendedor {seller_id % 4}")
            for seller_id in (9, 1, 2, 3, 4, 5, 6, 7)
        ],
        "dim_producto": [
            product(
                product_id,
                categoria=_CATEGORIES[product_id % 6],
                nombre=["Té", "TE", f"Nº {product_id}"][min(product_id, 3) - 1],
            )
            for product_id in range(1, 27)
        ],
        "dim_cliente": [
            _random_customer(rng, customer_id)
            for customer_id in (-70_000, -2, *range(1, 58), 70_000)
        ],
        "fact_pedido": orders,
        "fact_pedido_item": lines,
        "stg_cliente": _make_noisy_messages(
            rng, [_random_customer_change(rng) for _ in range(80)]
        ),
        "stg_pedido": _make_noisy_messages(
            rng, [_random_order_change(rng) for _ in range(260)]
        ),
        "stg_pedido_item": _make_noisy_messages(
            rng, [_random_line_change(rng) for _ in range(400)]
        ),
    }


def _random_customer(rng: random.Random, customer_id: int) -> dict:
    return customer(
        customer_id,
        razon_social=(
            rng.choice(_NAMES)
            if customer_id % 2 == 0
            else f"Puesto {customer_id * 7919}"
        ),
        canal="Kiosco" if customer_id == 1 else rng.choice(_SHOP_TYPES),
        zona=rng.choice(["Norte", "Sur", "", None]),
        localidad=rng.choice(_TOWNS),
        fecha_alta=rng.choice(["2020-01-01", "2025-06-01", "2026-08-30", "2027-01-01"]),
    )


def _orders(rng: random.Random) -> list[dict]:
    days = [date(2024, 7, 20) + timedelta(days=offset) for offset in range(780)]
    days = [day for day in days if (day.year, day.month) not in {(2025, 2), (2026, 4)}]
    rows = []
    for _ in range(900):
        customer_id = 1 if rng.random() < 0.33 else rng.choice([-2, 99, *range(2, 44)])
        active_days = (
            days
            if customer_id == 1
            else days[customer_id * 37 % 300 :][: 250 + customer_id * 53 % 600]
        )
        rows.append(
            order(
                None,
                rng.choice(active_days),
                customer_id,
                vendedor_id=rng.choice([1, 1, 1, 2, 3, 4, 99]),
                canal_venta=rng.choice(
                    ["Web", "Web", "Preventa", "WhatsApp", "Mostrador", "WEB", "Fax"]
                ),
                estado=rng.choice(
                    ["entregado"] * 12
                    + ["cancelado", "pendiente", "Entregado", "perdido"]
                ),
            )
        )
    rows += [
        order(None, date(2026, 8, 3), customer_id, vendedor_id=5 + customer_id % 2)
        for customer_id in range(44, 54)
    ]
    rows += [
        order(None, date(2025, 5, 5), 54, vendedor_id=7),
        order(None, date(2026, 9, 20), 55, estado="pendiente"),
    ]
    rows.sort(key=lambda row: row["fecha"] + timedelta(days=rng.choice([0] * 9 + [50])))
    return [
        {**row, "pedido_id": _FIRST_ORDER_ID + 2 * position}
        for position, row in enumerate(rows)
    ]


def _lines(rng: random.Random, orders: list[dict]) -> list[dict]:
    valid_orders = [
        row
        for row in orders
        if (row["cliente_id"], row["estado"]) == (1, "entregado")
        and row["vendedor_id"] < 9
    ]
    largest_order = next(row for row in valid_orders if row["vendedor_id"] == 1)
    rows = [line(1)]
    for header in orders:
        order_id, customer_id = header["pedido_id"], header["cliente_id"]
        if customer_id in range(44, 55):
            rows.append(
                line(
                    order_id,
                    producto_id=20 + customer_id % 2,
                    precio_unitario=0 if customer_id == 54 else "10.50",
                )
            )
            continue
        product_ids = [
            rng.choice([1, 1, 1, 1, 2, 2, 3, 99, *range(4, 13)])
            for _ in range(rng.randrange(6))
        ]
        if header is largest_order:
            product_ids = [1 + position % 12 for position in range(300)]
        if rng.random() < 0.06:
            product_ids += range(13, 19)
        rows += [
            line(
                order_id,
                3 * position - 1,
                product_id,
                cantidad=rng.choice([1, 1, 2, 3, 5, 12, 0, -1]),
                precio_unitario=rng.choice(
                    ["0", "0.05", "10.10", "12.50", "33.33", "99.99"]
                ),
                descuento_pct=rng.choice(
                    ["0.150", "0.090"]
                    if customer_id % 5 == 0
                    else ["0", "0.050", "0.125"]
                ),
                costo_unitario="80.00" if product_id == 3 else "9.99",
            )
            for position, product_id in enumerate(product_ids)
        ]
    # Add a product whose sales decline over the final months, with a one-month gap.
    order_id_by_month = {
        row["fecha"].strftime("%Y-%m"): row["pedido_id"] for row in valid_orders
    }
    declining_units = {"2026-05": 9, "2026-06": 7, "2026-08": 4, "2026-09": -2}
    return rows + [
        line(order_id_by_month[month], 32_000, 19, cantidad=units)
        for month, units in declining_units.items()
    ]


def _random_customer_change(rng: random.Random) -> dict:
    row = _random_customer(rng, rng.randrange(50, 70))
    long_field_overrides = [
        {"razon_social": "🛒" * 120},
        {"razon_social": "x" * 121},
        {"zona": "z" * 41},
        {"localidad": "l" * 61},
    ]
    return {**row, **rng.choice([*long_field_overrides, *[{}] * 8])}


def _random_order_id(rng: random.Random) -> int:
    return _FIRST_ORDER_ID + (0 if rng.random() < 0.33 else rng.randrange(90))


def _random_order_change(rng: random.Random) -> dict:
    return order(
        _random_order_id(rng),
        rng.choice(
            [
                "2026-08-31",
                "2024-09-01",
                "2026-08-10",
                "2026-08-11",
                "2026-09-01",
                "2006-08-10",
            ]
        ),
        rng.choice([1, 2, 3, 4, 5, 99]),
        vendedor_id=rng.choice([1, 2, 3, 4, 5, 99]),
        canal_venta=rng.choice(
            ["Web", "whatsapp", "MOSTRADÓR", "Preventa", "Web ", ""]
        ),
        estado=rng.choice(
            [
                "entregado",
                "pendiente",
                "CANCELADO",
                "Entregádo",
                "entregado ",
                "borrado",
            ]
        ),
        borrado=rng.random() < 0.12,
    )


def _random_line_change(rng: random.Random) -> dict:
    return line(
        _random_order_id(rng),
        rng.choice([-1, 2, 5, 7]),
        rng.choice([1, 2, 3, 4, 5, 99]),
        cantidad=rng.choice([1, 2, 3, -1, 0, 2_000_000_000]),
        precio_unitario=rng.choice(["0", "0.05", "10.10", "10.10", "9999999999.99"]),
        descuento_pct=rng.choice(["0", "0.050", "0.500", "-9.999"]),
    )


def _make_noisy_messages(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Convert rows to messages with random nulls, tied and out-of-order timestamps, and exact duplicates."""
    messages = [
        message(
            message_id,
            rng.randrange(12) * 30,
            {k: v for k, v in row.items() if rng.random() > 0.04},
        )
        for message_id, row in enumerate(rows)
    ]
    return messages + rng.sample(messages, len(messages) // 8)
