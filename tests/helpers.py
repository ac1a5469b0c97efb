import decimal


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def rows(df_or_rows):
    data = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    out = [tuple(norm(v) for v in r) for r in data]
    return sorted(out, key=lambda r: [(x is None, str(x)) for x in r])
