"""Text templates for common licences and their standard notices, keyed by SPDX identifier."""

_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {name} as published by the Free Software Foundation, either version {version} of the License,
    or (at your option) any later version."""

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_BSD_THIRD_CONDITION = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""

_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software."""

_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies."""

_APACHE_NOTICE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
    except in compliance with the License. You may obtain a copy of the License at"""

_MOZILLA_NOTICE = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at"""

_MOZILLA_1_1_NOTICE = """
    The contents of this file are subject to the Mozilla Public License Version 1.1 (the
    "License"); you may not use this file except in compliance with the License. You may obtain a
    copy of the License at"""

_UNLICENSE_GRANT = """
    This is free and unencumbered software released into the public domain.
    Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software,
    either in source code form or as a compiled binary, for any purpose, commercial or
    non-commercial, and by any means."""

_ZLIB_GRANT = """
    This software is provided 'as-is', without any express or implied warranty. In no event will
    the authors be held liable for any damages arising from the use of this software.
    Permission is granted to anyone to use this software for any purpose, including commercial
    applications, and to alter it and redistribute it freely, subject to the following
    restrictions:"""

_GFDL_NOTICE = """
    Permission is granted to copy, distribute and/or modify this document under the terms of the
    {name}, Version {version} or any later version published by the Free Software Foundation"""

# Creative Commons licence names keyed by code, and the versions available for all six licences.
_CREATIVE_COMMONS_NAMES = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CREATIVE_COMMONS_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}


def _build_short_notices(*names: str) -> tuple[str, ...]:
    verbs = ("Licensed", "Released", "Distributed")
    return tuple(f"{verb} under {name}" for name in names for verb in verbs)


def _build_gnu_templates(
    name: str, version: str, date: str, notice: str = _GNU_NOTICE
) -> tuple[str, ...]:
    title = f"{name}, Version {version}, {date}"
    notice = notice.format(name=name, version=version)
    return (title, notice, *_build_short_notices(f"the {name}, version {version}"))


def _build_gfdl_templates(version: str, date: str) -> tuple[str, ...]:
    return _build_gnu_templates(
        "GNU Free Documentation License", version, date, _GFDL_NOTICE
    )


def _build_creative_commons_templates(code: str, version: str) -> tuple[str, ...]:
    name = _CREATIVE_COMMONS_NAMES[code]
    if version < "4.0":
        name = name.replace("NoDerivatives", "NoDerivs")
    full_name = f"a Creative Commons {name} {version} {_CREATIVE_COMMONS_VERSIONS[version]} License"
    return _build_short_notices(f"CC {code} {version}", full_name)


TEMPLATES = {
    "AGPL-3.0": _build_gnu_templates(
        "GNU Affero General Public License", "3", "19 November 2007"
    ),
    "Apache-2.0": (
        _APACHE_NOTICE,
        *_build_short_notices("the Apache License, Version 2.0"),
    ),
    "BSD-2-Clause": (
        _BSD_CONDITIONS,
        *_build_short_notices("the BSD 2-Clause License"),
    ),
    "BSD-3-Clause": (
        _BSD_CONDITIONS + _BSD_THIRD_CONDITION,
        *_build_short_notices("the BSD 3-Clause License"),
    ),
    "BSL-1.0": _build_short_notices("the Boost Software License, Version 1.0"),
    **{
        f"CC-{code}-{version}": _build_creative_commons_templates(code, version)
        for code in _CREATIVE_COMMONS_NAMES
        for version in _CREATIVE_COMMONS_VERSIONS
    },
    "CC0-1.0": (
        "Creative Commons Legal Code CC0 1.0 Universal",
        *_build_short_notices("CC0 1.0 Universal"),
    ),
    "EPL-1.0": _build_short_notices("the Eclipse Public License 1.0"),
    "EPL-2.0": _build_short_notices("the Eclipse Public License 2.0"),
    "GFDL-1.2": _build_gfdl_templates("1.2", "November 2002"),
    "GFDL-1.3": _build_gfdl_templates("1.3", "3 November 2008"),
    "GPL-1.0": _build_gnu_templates("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": _build_gnu_templates("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": _build_gnu_templates("GNU General Public License", "3", "29 June 2007"),
    "ISC": (_ISC_GRANT, *_build_short_notices("the ISC License")),
    "LGPL-2.0": _build_gnu_templates(
        "GNU Library General Public License", "2", "June 1991"
    ),
    "LGPL-2.1": _build_gnu_templates(
        "GNU Lesser General Public License", "2.1", "February 1999"
    ),
    "LGPL-3.0": _build_gnu_templates(
        "GNU Lesser General Public License", "3", "29 June 2007"
    ),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
    "MIT": (_MIT_GRANT, *_build_short_notices("the MIT License")),
    "MPL-1.1": (
        _MOZILLA_1_1_NOTICE,
        *_build_short_notices("the Mozilla Public License, version 1.1"),
    ),
    "MPL-2.0": (
        _MOZILLA_NOTICE,
        *_build_short_notices("the Mozilla Public License, version 2.0"),
    ),
    "Unlicense": (_UNLICENSE_GRANT,),
    "Zlib": (_ZLIB_GRANT, *_build_short_notices("the zlib License")),
}
