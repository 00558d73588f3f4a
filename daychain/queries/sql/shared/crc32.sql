printf('%08x', xor(4294967295, list_reduce(
    [('0x' || pair)::BIGINT FOR pair IN regexp_extract_all(hex(encode($1)), '..')],
    lambda crc, byte: list_reduce(
        range(8), lambda bits, step: xor(bits >> 1, (bits & 1) * 3988292384), xor(crc, byte)),
    4294967295)))
