"""SQL expressions that identify a client in the fraud report."""

# Space-separated last name, first name and patronymic; null if any part is null.
FULL_NAME = "concat(last_name, ' ', first_name, ' ', patronymic)"

# Maps client dimension columns to the report's personal data columns.
PERSON_COLUMNS = ("passport_num AS passport", f"{FULL_NAME} AS fio", "phone")
