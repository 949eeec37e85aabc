"""Schema and constraint definitions for the service's tables."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
)

from kickabout.sources.schema import (
    ReferentialAction,
    Default,
    Field,
    ForeignKey,
    Table,
)

BIGINT = LongType()
INT = IntegerType()
SMALLINT = ShortType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
DATETIME = TimestampNTZType()

_ID = Field("id", BIGINT, required=True)
_CREATED_AT = Field("created_at", DATETIME, default=Default.LOAD_TIME)
_UPDATED_AT = Field("updated_at", DATETIME, default=Default.LOAD_TIME, stamped=True)

PLAYERS = Table(
    "players",
    (
        _ID,
        Field("firstname", TEXT, max_length=50),
        Field("lastname", TEXT, max_length=50),
        Field("email", TEXT, max_length=120),
        Field("phone", BIGINT, required=True, minimum=0),
    ),
    key="id",
    unique=("email", "phone"),
)

PLAYER_PROFILES = Table(
    "player_profiles",
    (
        Field("player_id", BIGINT, required=True),
        Field("homeland", TEXT, max_length=50),
        Field("native_language", TEXT, max_length=50),
        Field("birthday", DATE),
        Field("gender", TEXT),
        Field("is_active", INT),
        _CREATED_AT,
    ),
    key="player_id",
    foreign_keys=(
        ForeignKey("player_id", "players", on_update=ReferentialAction.CASCADE),
    ),
)

STADIUMS = Table(
    "stadiums",
    (
        _ID,
        Field("address", TEXT, max_length=50),
        Field("photo_path", TEXT, required=True, max_length=255),
        Field("max_players", SMALLINT, required=True, minimum=0, maximum=255),
    ),
    key="id",
)

TARIFFS = Table(
    "tariffs",
    (
        Field("stadium_id", BIGINT),
        Field("tarif_starts", INT, required=True, time_of_day=True),
        Field("tarif_ends", INT, required=True, time_of_day=True),
        Field("price", DecimalType(3, 2), required=True),
    ),
    foreign_keys=(ForeignKey("stadium_id", "stadiums"),),
)

MATCH_OFFER = Table(
    "match_offer",
    (
        _ID,
        Field("stadium_id", BIGINT),
        Field("start_time", DATETIME, required=True),
        # Recomputed values can be arbitrarily negative, so the type is wider than the input range.
        Field(
            "places",
            BIGINT,
            minimum=0,
            maximum=255,
            comment="Places still open to booking",
        ),
    ),
    key="id",
    foreign_keys=(ForeignKey("stadium_id", "stadiums"),),
)

MATCHES_PLAYERS = Table(
    "matches_players",
    (
        Field("match_id", BIGINT, required=True),
        Field("player_id", BIGINT, required=True),
    ),
    foreign_keys=(
        ForeignKey(
            "match_id",
            "match_offer",
            on_delete=ReferentialAction.CASCADE,
            on_update=ReferentialAction.CASCADE,
        ),
    ),
)

BOOKING_REQUESTS = Table(
    "booking_requests",
    (
        Field("seq", BIGINT, required=True),
        Field("op", TEXT, required=True),
        Field("match_id", BIGINT, required=True),
        Field("player_id", BIGINT, required=True),
        Field(
            "requested_at",
            DATETIME,
            comment="By the sender's clock; seq is the arrival order",
        ),
    ),
)

MEDIA_TYPES = Table(
    "media_types", (_ID, Field("name", TEXT, max_length=255), _CREATED_AT), key="id"
)

MEDIA = Table(
    "media",
    (
        _ID,
        Field("media_type_id", BIGINT, required=True),
        Field("match_id", BIGINT, required=True),
        Field("user_id", BIGINT),
        Field("body", TEXT),
        Field("filename", TEXT, max_length=255),
        Field("size_bytes", INT),
        Field("file_location", TEXT, max_length=255),
        _CREATED_AT,
        _UPDATED_AT,
    ),
    key="id",
    foreign_keys=(
        ForeignKey("match_id", "match_offer"),
        ForeignKey("media_type_id", "media_types"),
    ),
)

COMMENTS = Table(
    "comments",
    (
        _ID,
        Field("player_id", BIGINT, required=True),
        Field("media_id", BIGINT, required=True),
        Field("comment_text", TEXT),
        _CREATED_AT,
    ),
    key="id",
    foreign_keys=(
        ForeignKey("player_id", "players", on_update=ReferentialAction.CASCADE),
        ForeignKey("media_id", "media"),
    ),
)

LIKES = Table(
    "likes",
    (Field("user_id", BIGINT), Field("media_id", BIGINT)),
    foreign_keys=(
        ForeignKey(
            "user_id",
            "players",
            on_delete=ReferentialAction.CASCADE,
            on_update=ReferentialAction.CASCADE,
        ),
        ForeignKey(
            "media_id",
            "media",
            on_delete=ReferentialAction.CASCADE,
            on_update=ReferentialAction.CASCADE,
        ),
    ),
)

FRIEND_REQUESTS = Table(
    "friend_requests",
    (
        Field("initiator_user_id", BIGINT),
        Field("target_user_id", BIGINT),
        Field("status", TEXT),
    ),
)

MESSAGES = Table(
    "messages",
    (_ID, Field("from_user_id", BIGINT), Field("to_user_id", BIGINT), _CREATED_AT),
    key="id",
)

SHOP_USERS = Table(
    "shop_users",
    (
        _ID,
        Field("full_name", TEXT, max_length=255),
        Field("birthday_at", DATE),
        Field("created_at", TEXT),
        Field("updated_at", TEXT),
    ),
    key="id",
)

# The shop's buyers, orders, products and catalogs are stored under their TPC-H names.
BUYERS = Table(
    "customer",
    (
        Field("c_custkey", BIGINT, required=True),
        Field("c_name", TEXT),
        Field("c_nationkey", INT),
        Field("c_acctbal", DOUBLE),
        Field("c_mktsegment", TEXT),
    ),
    key="c_custkey",
)

ORDERS = Table(
    "orders",
    (
        Field("o_orderkey", BIGINT, required=True),
        Field("o_custkey", BIGINT),
        Field("o_orderstatus", TEXT),
        Field("o_totalprice", DOUBLE),
        Field("o_orderdate", DATETIME),
        Field("o_orderpriority", TEXT),
    ),
    key="o_orderkey",
)

PRODUCTS = Table(
    "part",
    (
        Field("p_partkey", BIGINT, required=True),
        Field("p_name", TEXT),
        Field("p_brand", TEXT),
        Field("p_type", TEXT),
        Field("p_size", INT, comment="The catalog that lists the product"),
        Field("p_retailprice", DOUBLE),
    ),
    key="p_partkey",
)

CATALOGS = Table(
    "nation",
    (Field("n_nationkey", INT), Field("n_name", TEXT), Field("n_regionkey", INT)),
    key="n_nationkey",
)

TABLES = {
    table.name: table
    for table in (
        PLAYERS,
        PLAYER_PROFILES,
        STADIUMS,
        TARIFFS,
        MATCH_OFFER,
        MATCHES_PLAYERS,
        BOOKING_REQUESTS,
        MEDIA_TYPES,
        MEDIA,
        COMMENTS,
        LIKES,
        FRIEND_REQUESTS,
        MESSAGES,
        SHOP_USERS,
        BUYERS,
        ORDERS,
        PRODUCTS,
        CATALOGS,
    )
}
