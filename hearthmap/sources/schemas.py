"""Schemas of the two published file formats, with the SQL that validates and casts each field."""

from dataclasses import dataclass

# The null marker used in the source files, and the maximum value of an unsigned 32-bit column.
NULL_MARKER = "\\N"
UNSIGNED_MAX = 4_294_967_295


@dataclass(frozen=True)
class Field:
    """A file column. ``conversion`` is SQL that casts the raw text ``@`` to a typed value, or to null if invalid."""

    name: str
    data_type: str
    conversion: str
    nullable: bool = False


@dataclass(frozen=True)
class FileFormat:
    """A headerless CSV format. Double quotes are treated as literal characters unless ``quoted`` is true."""

    fields: tuple[Field, ...]
    quoted: bool

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)


def text(name: str, max_bytes: int = 255) -> Field:
    """Define a free-text field of at most ``max_bytes`` bytes in UTF-8."""
    return Field(name, "string", f"if(octet_length(@) <= {max_bytes}, @, NULL)")


def code_field(name: str, max_characters: int) -> Field:
    """Define a short code field of at most ``max_characters`` characters."""
    return Field(name, "string", f"if(char_length(@) <= {max_characters}, @, NULL)")


def enum_field(name: str, *allowed_values: str) -> Field:
    """Define a string field restricted to ``allowed_values`` (case-sensitive)."""
    return Field(
        name, "string", f"if(@ IN ({', '.join(map(repr, allowed_values))}), @, NULL)"
    )


def integer_field(name: str) -> Field:
    """Define a signed 32-bit integer field."""
    return Field(name, "int", r"if(@ RLIKE r'\A-?[0-9]+\z', try_cast(@ AS int), NULL)")


def unsigned_field(name: str, nullable: bool = False) -> Field:
    """Define an unsigned 32-bit integer field."""
    cast_expr = "try_cast(@ AS bigint)"
    return Field(
        name,
        "bigint",
        rf"if(@ RLIKE r'\A[0-9]+\z' AND {cast_expr} <= {UNSIGNED_MAX}, {cast_expr}, NULL)",
        nullable,
    )


def coordinate_field(name: str, integer_digits: int) -> Field:
    """Define a coordinate field, rounded to eight decimal places (half away from zero)."""
    data_type = f"decimal({integer_digits + 8},8)"
    return Field(
        name,
        data_type,
        rf"if(@ RLIKE r'\A-?[0-9]+(\.[0-9]+)?\z', try_cast(@ AS {data_type}), NULL)",
    )


def day(name: str) -> Field:
    """Define a field holding a valid ``yyyy-MM-dd`` date. Any suffix after a space, usually a time, is dropped."""
    pattern = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( |\z)"
    return Field(
        name, "date", f"if(@ RLIKE r'{pattern}', try_cast(left(@, 10) AS date), NULL)"
    )


# The fields of a yearly sales file, in file order, with their published limits.
SALES_FORMAT = FileFormat(
    fields=(
        text("transaction_unique_identifier"),
        unsigned_field("price"),
        day("date_of_transfer"),
        code_field("postcode", 8),
        code_field("property_type", 1),
        code_field("new_build_flag", 1),
        code_field("tenure_type", 1),
        text("primary_addressable_object_name"),
        text("secondary_addressable_object_name"),
        text("street"),
        text("locality"),
        text("town_city"),
        text("district"),
        text("county"),
        code_field("ppd_category_type", 2),
        code_field("record_status", 2),
    ),
    quoted=True,
)

# The fields of the postcode gazetteer, in file order. The spelling ``lattitude`` matches the stored column name.
GAZETTEER_FORMAT = FileFormat(
    fields=(
        code_field("postcode", 8),
        enum_field("status", "live", "terminated"),
        enum_field("usertype", "small", "large"),
        unsigned_field("easting", nullable=True),
        unsigned_field("northing", nullable=True),
        integer_field("positional_quality_indicator"),
        enum_field(
            "country",
            "England",
            "Wales",
            "Scotland",
            "Northern Ireland",
            "Channel Islands",
            "Isle of Man",
        ),
        coordinate_field("lattitude", 3),
        coordinate_field("longitude", 2),
        text("postcode_no_space"),
        code_field("postcode_fixed_width_seven", 7),
        code_field("postcode_fixed_width_eight", 8),
        code_field("postcode_area", 2),
        code_field("postcode_district", 4),
        code_field("postcode_sector", 6),
        code_field("outcode", 4),
        code_field("incode", 3),
    ),
    quoted=False,
)
