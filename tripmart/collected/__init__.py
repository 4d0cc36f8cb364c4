"""Processing of manually collected destination listings for delivery to the application team.

Collectors submit Latin-1 CSV files, and the set and order of columns vary by collector.
"""

LISTING_COLUMNS = (
    "row_no",
    "name",
    "category",
    "description",
    "entry_price",
    "latitude",
    "longitude",
    "province",
    "postal_code",
    "facilities",
    "video_url",
)
