"""Source identifiers and the default data collection scope."""

API_SOURCE = "france_travail"
BOARD_SOURCE = "lindustrie_recrute"

# NAF divisions 10 to 33, which make up manufacturing.
MANUFACTURING_SECTORS = tuple(str(division) for division in range(10, 34))

# ROME codes of the industrial occupations to request statistics for.
INDUSTRIAL_OCCUPATIONS = tuple("""
    H2101 H2102 H2201 H2202 H2301 H2401 H2402 H2403 H2404 H2501 H2502 H2503 H2601
    H2602 H2701 H2801 H2901 H2902 H2903 H3101 H3201 H3302 H3401 H3403 I1101
    """.split())

# Territories to request statistics for: 01 to 95, and 971 to 974 overseas.
STATISTIC_TERRITORIES = tuple(
    f"{code:02d}" for code in (*range(1, 96), *range(971, 975))
)

# Observation window, in months, for the headline access-to-employment rate.
ACCESS_MONTHS = 6
