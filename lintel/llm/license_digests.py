"""Precomputed digests of long public licences whose full text is not bundled."""

# Pairs of SPDX identifier and ``canonical_digest`` of the published text. Licences with a "how to
# apply" appendix have three entries: the full text, and the text truncated just after and just
# before the "END OF TERMS AND CONDITIONS" line.
LONG_LICENSES = [
    ("Apache-2.0", "0749610a78259d76009a76118733627086b1b11e7443e83d06f0a3fa9aca5d95"),
    ("Apache-2.0", "a7c807bfdc58531154e513c1ee428b4831125fc73c75412a5256fe1b3b1e37d1"),
    ("Apache-2.0", "e5910baa6f57509aabc97a190ce2aa8c3ed90e6897862189de44a0206c2c322b"),
    (
        "Artistic-1.0-Perl",
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    ("CC0-1.0", "f557578c37d732ecb02a87f5bf4c740fee554643933f936aaea8dced873cf21c"),
    (
        "GFDL-1.2-only",
        "35c9fc3e7c327592f7c3fa77ae6147329129482cbced65d63608ac4bc243bd08",
    ),
    (
        "GFDL-1.3-only",
        "3d6cb1d4111b5a3b393d38e6899b1d73f78a8846d7a5cf77e7cf884a60787d22",
    ),
    (
        "GPL-1.0-only",
        "d828d70838f7937ae3f952000f5d230fbd5428a1459337149419ff080fe0b027",
    ),
    (
        "GPL-1.0-only",
        "0939bd7518c3a8cb44a4d826eef82f243b88534aaa69624ef4d05835e92bd7f5",
    ),
    (
        "GPL-1.0-only",
        "1bbc413a3f1b9b22f99c73b34beed9e051e75a3d73072791e39840062c2b28be",
    ),
    (
        "GPL-2.0-only",
        "ec3d209b9612d76b180bad8548b562940324fefab479f689a90769fd1ac99d7f",
    ),
    (
        "GPL-2.0-only",
        "2e01bf56372714460693056fa3528848dc6354fcbdd16191c3d6980161d6cbb0",
    ),
    (
        "GPL-2.0-only",
        "d0c1803ab9db70aec917e9d0d229be9f88d4b559bffc7334ddacdd18e4f084fa",
    ),
    (
        "GPL-3.0-only",
        "d5355fdf1e0ad71081c31f5a744cc78984334f3e8cf5e9c9e53a54dee9751abf",
    ),
    (
        "GPL-3.0-only",
        "0c44af59df62b7efc9ce8842814fd8c9697bba6b4cac0af1094e59acec381050",
    ),
    (
        "GPL-3.0-only",
        "c8acbac946f6486523666384ceec9acdc9b70d66024f80e0b57074ef6b7a1ed2",
    ),
    (
        "LGPL-2.0-only",
        "b52c52caeeec187e542bb72773615124aa970146f02b339eeaad118bab3e330a",
    ),
    (
        "LGPL-2.0-only",
        "49d9ceecefca00eb05373c1f66d5826a0c3071ce469ac27ff7dfb50153e9d098",
    ),
    (
        "LGPL-2.0-only",
        "fd742490c876207ba60eda2255c5898ee34dbe0c5639416c2af6b94f21c6e9b5",
    ),
    (
        "LGPL-2.1-only",
        "fd58a1b985a3221582f02cc210ab8762404c72903d1bd4150b0fce9d7f153132",
    ),
    (
        "LGPL-2.1-only",
        "dd627a46666a800d1e9068037baf2f4d6c8dd28f161bc00b316426563d51136d",
    ),
    (
        "LGPL-2.1-only",
        "cf6186a13ffc54f038ae6ac58dafc06098c6e3457174c76664968ec27e242900",
    ),
    (
        "LGPL-3.0-only",
        "3fd8c609ab9d50abd8cf8a51de58489cc08be69be96b0cae8e720ee4670ed12a",
    ),
    ("MPL-1.1", "3aa2a1fae6b7030406b7fb0ba3103259fca367fae4d3501595dccad6be006366"),
    ("MPL-2.0", "c22ebcd2510e58655e14cefd869e8ca353144749e7e76e44b26a623b5ec6cf79"),
]
