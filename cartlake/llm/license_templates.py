"""Templates for common licence texts and licence notices.

`[words]` is an optional group, which may be nested. `<name:n>` is a wildcard matching one to n
words. `a|b` matches either word. Everything else is required; case and punctuation are ignored.
A trailing `$` anchors the template to the end of the text.
"""

# Generic phrases that indicate licensing terms without identifying a specific licence.
PHRASES = (
    ("cc-by", "CC BY"),
    ("gpl", "General Public License"),
    ("reserved", "All rights reserved"),
)

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of <work:12> to deal in
the <work:2> without restriction, including without limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies of the <work:2> and to permit persons to
whom the <work:2> is|are furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice [including the next paragraph] shall be included in all
copies or substantial portions of the <work:1>
"""

_ISC_GRANT = """
Permission to use, copy, modify, and [or] distribute this software for any purpose with or without
fee is hereby granted
"""

_ISC = f"""
{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all
copies.
"""

_ZLIB = """
Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:
[<bullet:1>] The origin of this software must not be misrepresented; you must not claim that you
wrote the original software. If you use this software in a product, an
acknowledgment|acknowledgement in the product documentation would be appreciated but is not
required. [<bullet:1>] Altered source versions must be plainly marked as such, and must not be
misrepresented as being the original software. [<bullet:1>] This notice may not be removed or
altered from any source distribution.
"""

_DISCLAIMER = "The|This <work:2> is|are provided [by <holder:16>] as is"

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: [<bullet:1>] Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
[<bullet:1>] Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""

_NO_ENDORSEMENT_PREFIXES = (
    "Neither the name|names of <holder:12> nor the names of its|their contributors may",
    "The name|names of <holder:12> may not",
)

_NO_ENDORSEMENT = """
be used to endorse or promote products derived from this software without specific prior written
permission.
"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_CC_TERMS = {
    "nc": "[Non] Commercial|NonCommercial",
    "nd": "[No] Derivatives|Derivs|NoDerivatives|NoDerivs",
    "sa": "[Share] Alike|ShareAlike",
}


def _terminated_templates(label: str, conditions: str) -> list[tuple[str, str]]:
    """Build templates ending in the disclaimer or end of text, to rule out additional clauses."""
    return [(label, f"{conditions} {terminator}") for terminator in (_DISCLAIMER, "$")]


def _gnu_template(variant: str, version: str) -> str:
    return f"""
    GNU {variant} General Public License [<abbreviation:1>]
    [as published by the Free Software Foundation] [either] version|v {version}
    """


def _cc_templates(terms: str) -> list[tuple[str, str]]:
    expanded_terms = " ".join(_CC_TERMS[term] for term in terms.split("-"))
    names = f"CC BY {terms}", f"Creative Commons Attribution {expanded_terms}"
    return [
        (f"cc-by-{terms}", f"{name} 1|2|3|4|License|Licence [0|5]") for name in names
    ]


_NOTICES = (
    *_terminated_templates("mit", _MIT),
    ("mit", "under [the [terms of the]] MIT License|Licence"),
    *_terminated_templates("isc", _ISC),
    ("zlib", _ZLIB),
    ("0bsd", f"{_ISC_GRANT}. The software is provided"),
    ("bsd-2-clause", f"{_BSD} This software is provided"),
    *(
        notice
        for prefix in _NO_ENDORSEMENT_PREFIXES
        for notice in _terminated_templates(
            "bsd-3-clause", f"{_BSD} [<bullet:1>] {prefix} {_NO_ENDORSEMENT}"
        )
    ),
    ("apache-2.0", "[Licensed under the] Apache License|Licence [Version|v] 2.0"),
    ("bsl-1.0", "Boost Software License [Version|v] 1.0"),
    ("psf-2.0", "Python Software Foundation License [Version|v] 2"),
    ("epl-1.0", "Eclipse Public License [Version|v] 1.0"),
    ("epl-2.0", "Eclipse Public License [Version|v] 2.0"),
    ("mpl-1.1", "Mozilla Public License [Version|v] 1.1"),
    ("mpl-2.0", "[subject to the terms of the] Mozilla Public License [Version|v] 2.0"),
    ("gpl-2.0", _gnu_template("", "2")),
    ("gpl-3.0", _gnu_template("", "3")),
    ("lgpl-2.0", _gnu_template("Library", "2")),
    ("lgpl-2.1", _gnu_template("Lesser", "2.1")),
    ("lgpl-3.0", _gnu_template("Lesser", "3")),
    ("agpl-3.0", _gnu_template("Affero", "3")),
    ("gfdl-1.2", "GNU Free Documentation License [Version|v] 1.2"),
    ("gfdl-1.3", "GNU Free Documentation License [Version|v] 1.3"),
    ("unlicense", _UNLICENSE),
    ("cc0-1.0", "CC0 1.0 [Universal] [Public Domain Dedication]"),
)

TEMPLATES = (
    *PHRASES,
    *_NOTICES,
    *((label, f"SPDX-License-Identifier: {label}") for label in dict(_NOTICES)),
    *(
        notice
        for terms in ("nc", "nc-nd", "nc-sa", "nd", "sa")
        for notice in _cc_templates(terms)
    ),
)
