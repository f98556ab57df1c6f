"""Table specifications for the regional statistics model.

Two facts (population cube, land use) share the region and period dimensions; ages
snowflake to category groups. Every table spec holds its Spark schema, its primary key,
the feed entity it is loaded from and the mapping of feed fields to columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 46 land-use areas in hectares, in feed order: feed field name, then table column.
# Feed names are CamelCase plus the 1-based position; the column is its snake-case form.
LAND_USE_AREAS: tuple[tuple[str, str], ...] = (
    ("TotaleOppervlakte_1", "totale_oppervlakte"),
    ("TotaalVerkeersterrein_2", "totaal_verkeersterrein"),
    ("Spoorterrein_3", "spoorterrein"),
    ("Wegverkeersterrein_4", "wegverkeersterrein"),
    ("Vliegveld_5", "vliegveld"),
    ("TotaalBebouwdTerrein_6", "totaal_bebouwd_terrein"),
    ("Woonterrein_7", "woonterrein"),
    ("TerreinVoorDetailhandelEnHoreca_8", "terrein_voor_detailhandel_en_horeca"),
    ("TerreinVoorOpenbareVoorzieningen_9", "terrein_voor_openbare_voorzieningen"),
    ("TerreinVoorSociaalCultureleVoorz_10", "terrein_voor_sociaal_culturele_voorz"),
    ("Bedrijventerrein_11", "bedrijventerrein"),
    ("TotaalSemiBebouwdTerrein_12", "totaal_semi_bebouwd_terrein"),
    ("Stortplaats_13", "stortplaats"),
    ("Wrakkenopslagplaats_14", "wrakkenopslagplaats"),
    ("Begraafplaats_15", "begraafplaats"),
    ("Delfstofwinplaats_16", "delfstofwinplaats"),
    ("Bouwterrein_17", "bouwterrein"),
    ("SemiVerhardOverigTerrein_18", "semi_verhard_overig_terrein"),
    ("TotaalRecreatieterrein_19", "totaal_recreatieterrein"),
    ("ParkEnPlantsoen_20", "park_en_plantsoen"),
    ("Sportterrein_21", "sportterrein"),
    ("Volkstuin_22", "volkstuin"),
    ("DagrecreatiefTerrein_23", "dagrecreatief_terrein"),
    ("VerblijfsrecreatiefTerrein_24", "verblijfsrecreatief_terrein"),
    ("TotaalAgrarischTerrein_25", "totaal_agrarisch_terrein"),
    ("TerreinVoorGlastuinbouw_26", "terrein_voor_glastuinbouw"),
    ("OverigAgrarischTerrein_27", "overig_agrarisch_terrein"),
    ("TotaalBosEnOpenNatuurlijkTerrein_28", "totaal_bos_en_open_natuurlijk_terrein"),
    ("Bos_29", "bos"),
    ("OpenDroogNatuurlijkTerrein_30", "open_droog_natuurlijk_terrein"),
    ("OpenNatNatuurlijkTerrein_31", "open_nat_natuurlijk_terrein"),
    ("TotaalBinnenwater_32", "totaal_binnenwater"),
    ("IJsselmeerMarkermeer_33", "ijsselmeer_markermeer"),
    ("AfgeslotenZeearm_34", "afgesloten_zeearm"),
    ("RijnEnMaas_35", "rijn_en_maas"),
    ("Randmeer_36", "randmeer"),
    ("Spaarbekken_37", "spaarbekken"),
    ("RecreatiefBinnenwater_38", "recreatief_binnenwater"),
    ("BinnenwaterVoorDelfstofwinning_39", "binnenwater_voor_delfstofwinning"),
    ("VloeiEnOfSlibveld_40", "vloei_en_of_slibveld"),
    ("OverigBinnenwater_41", "overig_binnenwater"),
    ("TotaalBuitenwater_42", "totaal_buitenwater"),
    ("WaddenzeeEemsDollard_43", "waddenzee_eems_dollard"),
    ("Oosterschelde_44", "oosterschelde"),
    ("Westerschelde_45", "westerschelde"),
    ("Noordzee_46", "noordzee"),
)

AREA_COLUMNS: tuple[str, ...] = tuple(c for _, c in LAND_USE_AREAS)
TOTAL_AREA = "totale_oppervlakte"
MAIN_PREFIX = "totaal_"
# Areas other than the grand total: 8 main categories and 37 subcategories.
SHARE_AREAS: tuple[str, ...] = tuple(c for c in AREA_COLUMNS if c != TOTAL_AREA)
MAIN_AREAS: tuple[str, ...] = tuple(c for c in SHARE_AREAS if c.startswith(MAIN_PREFIX))
SUB_AREAS: tuple[str, ...] = tuple(c for c in SHARE_AREAS if not c.startswith(MAIN_PREFIX))

POPULATION = "bevolking_1_januari"
MEASURES: tuple[str, ...] = (POPULATION, *AREA_COLUMNS)

# The seven land-use growth features of the growth models, in model order.
MODEL_FEATURE_AREAS: tuple[str, ...] = (
    "wegverkeersterrein",
    "woonterrein",
    "bedrijventerrein",
    "begraafplaats",
    "sportterrein",
    "volkstuin",
    "overig_agrarisch_terrein",
)
MODEL_FEATURES: tuple[str, ...] = tuple(f"{c}_growth" for c in MODEL_FEATURE_AREAS)
MODEL_LABEL = f"{POPULATION}_growth"

# Names of the four growth models, in the order that breaks ties between them.
MODEL_NAMES: tuple[str, ...] = ("LinearRegression", "SVM", "DecisionTreeRegressor", "KernelRidgeRegression")

# Titles of the total members of the population cube.
TOTAL_SEX_TITLE = "Totaal mannen en vrouwen"
TOTAL_MARITAL_TITLE = "Totaal burgerlijke staat"
TOTAL_AGE_GROUP_TITLE = "Totaal"
MUNICIPALITY_PREFIX = "GM"
COUNTRY_PREFIX = "NL"


def area_hierarchy() -> dict[str, tuple[str, ...]]:
    """Parent column to children: each main category owns the columns after it up to the
    next main category, and the grand total owns the main categories."""
    tree: dict[str, list[str]] = {TOTAL_AREA: []}
    parent = None
    for c in SHARE_AREAS:
        if c.startswith(MAIN_PREFIX):
            parent = c
            tree[TOTAL_AREA].append(c)
            tree[c] = []
        elif parent is not None:
            tree[parent].append(c)
    return {k: tuple(v) for k, v in tree.items()}


@dataclass(frozen=True)
class TableSpec:
    """Schema, key and feed mapping of one stored table."""

    name: str
    schema: T.StructType
    primary_key: tuple[str, ...]
    entity: str | None = None
    feed_fields: tuple[str, ...] = ()
    not_null: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.schema.fields)

    @property
    def required(self) -> list[str]:
        """Columns that may not be null."""
        return list(dict.fromkeys([*self.primary_key, *self.not_null]))

    def mapping(self) -> dict[str, str]:
        """Feed field to column, in column order."""
        return dict(zip(self.feed_fields, self.columns))


def _schema(*cols: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in cols])


S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()

BURGSTAAT = TableSpec(
    "burgstaat",
    _schema(("burgst_key", S, False), ("burgerlijkestaat", S, False), ("description", S, True), ("categorygroupid", I, True)),
    ("burgst_key",), "BurgerlijkeStaat", ("Key", "Title", "Description", "CategoryGroupID"),
    ("burgst_key", "burgerlijkestaat"),
)
CATEGORYGROUP = TableSpec(
    "categorygroup",
    _schema(("catgroup_key", I, False), ("dimensionkey", S, False), ("catgroup", S, False), ("description", S, True), ("parentid", I, True)),
    ("catgroup_key",), "CategoryGroups", ("ID", "DimensionKey", "Title", "Description", "ParentID"),
    ("catgroup_key", "dimensionkey", "catgroup"),
)
LEEFTIJD = TableSpec(
    "leeftijd",
    _schema(("leeftijd_key", I, False), ("leeftijd", S, False), ("description", S, True), ("categorygroupid", I, True)),
    ("leeftijd_key",), "Leeftijd", ("Key", "Title", "Description", "CategoryGroupID"),
    ("leeftijd_key", "leeftijd"),
)
GESLACHT = TableSpec(
    "geslacht",
    _schema(("geslacht_key", S, False), ("geslacht", S, False), ("description", S, True), ("categorygroupid", I, True)),
    ("geslacht_key",), "Geslacht", ("Key", "Title", "Description", "CategoryGroupID"),
    ("geslacht_key", "geslacht"),
)
PERIODEN = TableSpec(
    "perioden",
    _schema(("datum_key", S, False), ("jaar", I, False), ("description", S, True), ("status", S, False)),
    ("datum_key",), "Perioden", ("Key", "Title", "Description", "Status"),
    ("datum_key", "jaar", "status"),
)
REGIOS = TableSpec(
    "regios",
    _schema(("regio_key", S, False), ("regio", S, False), ("description", S, True), ("categorygroupid", I, True)),
    ("regio_key",), "RegioS", ("Key", "Title", "Description", "CategoryGroupID"),
    ("regio_key", "regio"),
)
BEVOLKING = TableSpec(
    "bevolking",
    _schema(
        ("id", L, False), ("geslacht_key", S, False), ("leeftijd_key", I, False), ("burgst_key", S, False),
        ("regio_key", S, False), ("datum_key", S, False), (POPULATION, L, True), ("gemiddelde_bevolking", D, True),
    ),
    ("id",), "TypedDataSet",
    ("ID", "Geslacht", "Leeftijd", "BurgerlijkeStaat", "RegioS", "Perioden", "BevolkingOp1Januari_1", "GemiddeldeBevolking_2"),
    ("id", "geslacht_key", "leeftijd_key", "burgst_key", "regio_key", "datum_key"),
)
BODEMGEBRUIK = TableSpec(
    "bodemgebruik",
    _schema(("id", L, False), ("regio_key", S, False), ("datum_key", S, False), *((c, L, True) for c in AREA_COLUMNS)),
    ("id",), "TypedDataSet", ("ID", "RegioS", "Perioden", *(f for f, _ in LAND_USE_AREAS)),
    ("id", "regio_key", "datum_key"),
)

# Dimensions in load order: category groups before ages, whose group id refers to them.
DIMENSIONS: tuple[TableSpec, ...] = (CATEGORYGROUP, GESLACHT, BURGSTAAT, LEEFTIJD, PERIODEN, REGIOS)
TABLES: dict[str, TableSpec] = {t.name: t for t in (*DIMENSIONS, BEVOLKING, BODEMGEBRUIK)}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("bevolking", "geslacht_key", "geslacht", "geslacht_key"),
    ("bevolking", "leeftijd_key", "leeftijd", "leeftijd_key"),
    ("bevolking", "burgst_key", "burgstaat", "burgst_key"),
    ("bevolking", "regio_key", "regios", "regio_key"),
    ("bevolking", "datum_key", "perioden", "datum_key"),
    ("bodemgebruik", "regio_key", "regios", "regio_key"),
    ("bodemgebruik", "datum_key", "perioden", "datum_key"),
    ("leeftijd", "categorygroupid", "categorygroup", "catgroup_key"),
)

# Staged population rows: every column a string, as delivered, plus staging metadata.
STAGED_POPULATION_COLUMNS: tuple[str, ...] = (
    "id", "geslacht_key", "leeftijd_key", "burgst_key", "regio_key", "datum_key",
    POPULATION, "gemiddelde_bevolking",
)
STAGED_LAND_USE_COLUMNS: tuple[str, ...] = ("id", "regio_key", "datum_key", *AREA_COLUMNS)
LAND_USE_FEED_FIELDS: tuple[str, ...] = ("ID", "RegioS", "Perioden", *(f for f, _ in LAND_USE_AREAS))
LAND_USE_FIELD_TO_COLUMN: dict[str, str] = dict(zip(LAND_USE_FEED_FIELDS, STAGED_LAND_USE_COLUMNS))
