"""Hypothesis strategies for synthetic records."""

from hypothesis import strategies as st

_texts = st.none() | st.text(max_size=8) | st.text(' "\\,\n\r\t#µ测\x00', max_size=6)
_numbers = st.none() | st.floats(allow_nan=False)

any_records = st.fixed_dictionaries(
    {
        "location": _texts,
        "parameter": _texts,
        "date": st.none() | st.dictionaries(st.sampled_from(["utc", "local"]), _texts),
        "coordinates": st.none()
        | st.dictionaries(
            st.sampled_from(["latitude", "longitude", "elevation"]), _numbers
        ),
        "unit": _texts,
        "country": _texts,
        "city": _texts,
        "value": _numbers,
    }
)
