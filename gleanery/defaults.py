"""Default settings, configured to harvest qualitative-research datasets."""

from __future__ import annotations

from pyspark.sql import SparkSession

from gleanery.schemas import SETTINGS_SCHEMAS
from gleanery.settings import ClassificationScheme, HarvestPlan, ClassificationRule
from gleanery.sources.tables import create_literal_table

# Search terms for data repositories, in run order. Dataverse servers have low rate limits, so only
# the first five terms are used for them.
REPOSITORY_TERMS = (
    "qdpx",
    "mqda",
    "refi-qda",
    "qualitative data analysis",
    "interview transcript qualitative",
    "nvivo qualitative",
    "atlas.ti qualitative",
    "thematic analysis interview",
)

# Search terms for code hosts, in run order.
CODE_HOST_TERMS = (
    "qdpx qualitative",
    "refi-qda",
    "nvivo qualitative research",
    "qualitative data analysis interview transcript",
    "atlas.ti qualitative",
    "thematic analysis interview dataset",
    "mqda qualitative",
)

TERMS_BY_FORMAT = {
    "zenodo": REPOSITORY_TERMS,
    "dataverse": REPOSITORY_TERMS[:5],
    "github": CODE_HOST_TERMS,
}

# Public repositories to harvest, in run order: (name, repository id, URL, API format).
SOURCES = (
    ("zenodo", 1, "https://zenodo.org/", "zenodo"),
    ("dataverse-no", 6, "https://dataverse.no/", "dataverse"),
    ("ada", 7, "https://dataverse.ada.edu.au/", "dataverse"),
    ("uni-halle", 16, "https://opendata.uni-halle.de/", "dataverse"),
    ("github", 100, "https://github.com/", "github"),
)

# Classification rules in order of precedence: (division code, space-separated cues).
# In a cue, '_' is a single-character wildcard.
RULES = (
    ("72", "qdpx mqda refi_qda atlas.ti nvivo maxqda qualitative_analys"),
    ("72", "interview transcript qualitative_data grounded_theory thematic"),
    ("72", "survey questionnaire mixed_method coding_frame"),
    ("85", "education teaching learning pedagogy school university"),
    ("86", "health clinical patient hospital nursing therapy medical"),
    ("88", "social_work welfare community_care"),
    ("62", "software programming algorithm computer_science data_science"),
    ("63", "information_service digital_archive open_data repository"),
    ("58", "publish journal open_access scholarly_communication"),
    ("91", "library archive museum cultural_heritage digital_humanities"),
    ("69", "legal law court justice regulation policy"),
    ("64", "finance bank investment insurance economic"),
    ("38", "environment pollution climate ecology sustainability"),
    ("01", "agriculture farming crop livestock rural"),
    ("41", "construction building infrastructure urban_planning"),
    ("59", "media film video broadcast journalism"),
    ("93", "sport recreation leisure tourism"),
    ("90", "arts creative culture performance music"),
)

# Divisions of the UN's International Standard Industrial Classification: (code, section, name).
DIVISIONS = (
    ("01", "A", "Crop and animal production, hunting and related service activities"),
    ("02", "A", "Forestry and logging"),
    ("03", "A", "Fishing and aquaculture"),
    ("05", "B", "Mining of coal and lignite"),
    ("06", "B", "Extraction of crude petroleum and natural gas"),
    ("07", "B", "Mining of metal ores"),
    ("08", "B", "Other mining and quarrying"),
    ("09", "B", "Mining support service activities"),
    ("10", "C", "Manufacture of food products"),
    ("11", "C", "Manufacture of beverages"),
    ("13", "C", "Manufacture of textiles"),
    ("20", "C", "Manufacture of chemicals and chemical products"),
    ("21", "C", "Manufacture of pharmaceutical products"),
    ("26", "C", "Manufacture of computer, electronic and optical products"),
    ("28", "C", "Manufacture of machinery and equipment n.e.c."),
    ("35", "D", "Electricity, gas, steam and air conditioning supply"),
    ("38", "E", "Waste collection, treatment and disposal activities"),
    ("41", "F", "Construction of buildings"),
    ("42", "F", "Civil engineering"),
    ("47", "G", "Retail trade, except of motor vehicles and motorcycles"),
    ("55", "I", "Accommodation"),
    ("56", "I", "Food and beverage service activities"),
    ("58", "J", "Publishing activities"),
    ("59", "J", "Motion picture, video and television programme production"),
    ("61", "J", "Telecommunications"),
    ("62", "J", "Computer programming, consultancy and related activities"),
    ("63", "J", "Information service activities"),
    ("64", "K", "Financial service activities, except insurance and pension funding"),
    ("65", "K", "Insurance, reinsurance and pension funding"),
    ("68", "L", "Real estate activities"),
    ("69", "M", "Legal and accounting activities"),
    ("70", "M", "Activities of head offices; management consultancy activities"),
    ("71", "M", "Architectural and engineering activities; technical testing"),
    ("72", "M", "Scientific research and development"),
    ("73", "M", "Advertising and market research"),
    ("74", "M", "Other professional, scientific and technical activities"),
    ("75", "M", "Veterinary activities"),
    ("78", "N", "Employment activities"),
    ("82", "N", "Office administrative, office support and other business support"),
    ("84", "O", "Public administration and defence; compulsory social security"),
    ("85", "P", "Education"),
    ("86", "Q", "Human health activities"),
    ("87", "Q", "Residential care activities"),
    ("88", "Q", "Social work activities without accommodation"),
    ("90", "R", "Creative, arts and entertainment activities"),
    ("91", "R", "Libraries, archives, museums and other cultural activities"),
    ("93", "R", "Sports activities and amusement and recreation activities"),
    ("94", "S", "Activities of membership organisations"),
    ("96", "S", "Other personal service activities"),
    ("99", "U", "Activities of extraterritorial organisations and bodies"),
)


def default_plan(spark: SparkSession) -> HarvestPlan:
    """Build the default harvest plan from `SOURCES` and `TERMS_BY_FORMAT`."""
    sources = [
        (source_ord, *source) for source_ord, source in enumerate(SOURCES, start=1)
    ]
    terms = [
        (name, term, term_ord)
        for name, _, _, api_format in SOURCES
        for term_ord, term in enumerate(TERMS_BY_FORMAT[api_format], start=1)
    ]
    return HarvestPlan(
        create_literal_table(spark, sources, SETTINGS_SCHEMAS["harvest_sources"]),
        create_literal_table(spark, terms, SETTINGS_SCHEMAS["search_terms"]),
    )


def default_scheme(spark: SparkSession) -> ClassificationScheme:
    """Build the default classification scheme from `RULES` and `DIVISIONS`."""
    rules = tuple(
        ClassificationRule(rule_ord, division, tuple(cues.split()))
        for rule_ord, (division, cues) in enumerate(RULES, start=1)
    )
    divisions = create_literal_table(
        spark, DIVISIONS, SETTINGS_SCHEMAS["industry_divisions"]
    )
    return ClassificationScheme(rules, divisions)
