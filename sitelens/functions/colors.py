"""CSS colours as column expressions: parsing, layering and contrast."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import trimmed

# The named colours of CSS and their hexadecimal values.
NAMED_COLORS = """
aliceblue=f0f8ff antiquewhite=faebd7 aqua=00ffff aquamarine=7fffd4 azure=f0ffff beige=f5f5dc
bisque=ffe4c4 black=000000 blanchedalmond=ffebcd blue=0000ff blueviolet=8a2be2 brown=a52a2a
burlywood=deb887 cadetblue=5f9ea0 chartreuse=7fff00 chocolate=d2691e coral=ff7f50
cornflowerblue=6495ed cornsilk=fff8dc crimson=dc143c cyan=00ffff darkblue=00008b darkcyan=008b8b
darkgoldenrod=b8860b darkgray=a9a9a9 darkgreen=006400 darkgrey=a9a9a9 darkkhaki=bdb76b
darkmagenta=8b008b darkolivegreen=556b2f darkorange=ff8c00 darkorchid=9932cc darkred=8b0000
darksalmon=e9967a darkseagreen=8fbc8f darkslateblue=483d8b darkslategray=2f4f4f darkslategrey=2f4f4f
darkturquoise=00ced1 darkviolet=9400d3 deeppink=ff1493 deepskyblue=00bfff dimgray=696969
dimgrey=696969 dodgerblue=1e90ff firebrick=b22222 floralwhite=fffaf0 forestgreen=228b22
fuchsia=ff00ff gainsboro=dcdcdc ghostwhite=f8f8ff gold=ffd700 goldenrod=daa520 gray=808080
green=008000 greenyellow=adff2f grey=808080 honeydew=f0fff0 hotpink=ff69b4 indianred=cd5c5c
indigo=4b0082 ivory=fffff0 khaki=f0e68c lavender=e6e6fa lavenderblush=fff0f5 lawngreen=7cfc00
lemonchiffon=fffacd lightblue=add8e6 lightcoral=f08080 lightcyan=e0ffff lightgoldenrodyellow=fafad2
lightgray=d3d3d3 lightgreen=90ee90 lightgrey=d3d3d3 lightpink=ffb6c1 lightsalmon=ffa07a
lightseagreen=20b2aa lightskyblue=87cefa lightslategray=778899 lightslategrey=778899
lightsteelblue=b0c4de lightyellow=ffffe0 lime=00ff00 limegreen=32cd32 linen=faf0e6 magenta=ff00ff
maroon=800000 mediumaquamarine=66cdaa mediumblue=0000cd mediumorchid=ba55d3 mediumpurple=9370db
mediumseagreen=3cb371 mediumslateblue=7b68ee mediumspringgreen=00fa9a mediumturquoise=48d1cc
mediumvioletred=c71585 midnightblue=191970 mintcream=f5fffa mistyrose=ffe4e1 moccasin=ffe4b5
navajowhite=ffdead navy=000080 oldlace=fdf5e6 olive=808000 olivedrab=6b8e23 orange=ffa500
orangered=ff4500 orchid=da70d6 palegoldenrod=eee8aa palegreen=98fb98 paleturquoise=afeeee
palevioletred=db7093 papayawhip=ffefd5 peachpuff=ffdab9 peru=cd853f pink=ffc0cb plum=dda0dd
powderblue=b0e0e6 purple=800080 rebeccapurple=663399 red=ff0000 rosybrown=bc8f8f royalblue=4169e1
saddlebrown=8b4513 salmon=fa8072 sandybrown=f4a460 seagreen=2e8b57 seashell=fff5ee sienna=a0522d
silver=c0c0c0 skyblue=87ceeb slateblue=6a5acd slategray=708090 slategrey=708090 snow=fffafa
springgreen=00ff7f steelblue=4682b4 tan=d2b48c teal=008080 thistle=d8bfd8 tomato=ff6347
turquoise=40e0d0 violet=ee82ee wheat=f5deb3 white=ffffff whitesmoke=f5f5f5 yellow=ffff00
yellowgreen=9acd32
"""

_CHANNEL = r"[ \t\r\n\f]*(\d{1,3})[ \t\r\n\f]*"
_RGB = rf"^rgb\({_CHANNEL},{_CHANNEL},{_CHANNEL}\)$"
_RGBA = rf"^rgba\({_CHANNEL},{_CHANNEL},{_CHANNEL},[ \t\r\n\f]*(\d*\.?\d+)[ \t\r\n\f]*\)$"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def parse_color(text: Column) -> Column:
    """[red, green, blue, opacity] of a colour, channels from 0 to 255; NULL if it is none.

    Known are #rgb, #rrggbb, rgb(), rgba(), transparent and the named colours, in any case.
    """
    names = F.str_to_map(F.lit(NAMED_COLORS.strip()), F.lit(r"\s+"), F.lit("="))

    def numbers(c: Column, pattern: str, groups: int) -> list[Column]:
        return [F.regexp_extract(c, pattern, i).cast("double") for i in range(1, groups + 1)]

    def from_digits(digits: Column) -> Column:
        channels = [F.conv(F.substring(digits, i, 2), 16, 10).cast("double") for i in (1, 3, 5)]
        return F.when(digits.isNotNull(), F.array(*channels, F.lit(1.0)))

    def parsed(c: Column) -> Column:
        digits = (F.when(c.rlike(r"^#[0-9a-f]{6}$"), F.substring(c, 2, 6))
                  .when(c.rlike(r"^#[0-9a-f]{3}$"), F.regexp_replace(c, "^#(.)(.)(.)$", "$1$1$2$2$3$3"))
                  .otherwise(F.try_element_at(names, c)))
        return (F.when(c == "transparent", F.array(*[F.lit(0.0)] * 4))
                .when(c.rlike(_RGB), F.array(*numbers(c, _RGB, 3), F.lit(1.0)))
                .when(c.rlike(_RGBA), F.array(*numbers(c, _RGBA, 4)))
                .otherwise(_bound(digits, from_digits)))

    color = _bound(F.lower(trimmed(text)), parsed)
    return _bound(color, lambda v: F.when((F.array_max(v) <= 255) & (v[3] <= 1), v))


def layered(color: Column, below: Column) -> Column:
    """What is seen of a colour on top of an opaque one."""
    return F.when(color.isNotNull() & below.isNotNull(), F.array(
        *[color[3] * color[i] + (1 - color[3]) * below[i] for i in range(3)], F.lit(1.0)))


def luminance(color: Column) -> Column:
    """Relative luminance by the Web Content Accessibility Guidelines, from 0 to 1."""
    def linear(channel: Column) -> Column:
        c = channel / 255
        return F.when(c <= 0.04045, c / 12.92).otherwise(F.pow((c + 0.055) / 1.055, 2.4))
    return 0.2126 * linear(color[0]) + 0.7152 * linear(color[1]) + 0.0722 * linear(color[2])


def contrast(one: Column, other: Column) -> Column:
    """Contrast ratio of two luminances, from 1 to 21; NULL if either is."""
    ratio = (F.greatest(one, other) + 0.05) / (F.least(one, other) + 0.05)
    return F.when(one.isNotNull() & other.isNotNull(), ratio)
