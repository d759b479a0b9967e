"""Wording of common licence notices, as (label, text).

Disclaimers of warranty are left out, because many licences share them and they name none.
"""

NOTICES = (
    ("mit", "Released under the MIT License"),
    ("mit", """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files, to deal in the Software without restriction"""),
    ("mit", """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software."""),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("apache-2", """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License."""),
    ("apache-2", "You may not use this file except in compliance with the License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", """
This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"""),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl-3", """
You can redistribute it and/or modify it under the terms of the GNU General Public License as
published by the Free Software Foundation, either version 3 of the License"""),
    ("bsd", """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("mpl-2", """
If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""),
    ("isc", """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies."""),
    ("zlib", """
Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the
original software."""),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("unlicense", """
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""),
)
