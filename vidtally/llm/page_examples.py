"""Hand-labelled examples of page parts, from which the extraction model learns by default.

All texts are made up.  MAIN holds articles as sites mark them up, OTHER what surrounds them: menus,
headers, footers, side columns, notices, adverts, forms and reader comments."""

MAIN = (
    "<article><h1>Rivers in spring</h1><p>The water rose for three days, and the lower fields stood under it.</p><p>Nobody left.</p></article>",
    "<article class='post'><h2>A short note</h2><p>Yes.</p><p>We will write more when the <a href='/r'>report</a> is out, which takes a week.</p></article>",
    "<main><h1>Old bridges</h1><p>Stone lasts.</p><ul><li>The first was built by hand.</li><li>The second burned.</li></ul></main>",
    "<main id='content'><article><h1>Bread</h1><p>Flour, water, salt and time are all it needs.</p><blockquote>Patience, said the baker.</blockquote></article></main>",
    "<div class='article-body'><p>The committee met again on Monday and agreed on very little, as its members had expected.</p><p>It meets next month.</p></div>",
    "<div id='content'><h1>Night trains</h1><p>They are slow, and that is the point of them, say those who take them.</p><p>Tickets sell out.</p></div>",
    "<div class='entry-content'><p>Snow fell early.</p><p>By noon the road over the pass was closed, and the village was quiet.</p><pre>minus 4</pre></div>",
    "<div class='post text story'><h3>Part two</h3><p>She counted the boats twice, then wrote the number down and went home.</p></div>",
    "<article><section><h2>Method</h2><p>Each sample was weighed.</p><table><tr><td>First</td><td>12 g</td></tr></table></section></article>",
    "<div><div><h1>The well</h1><p>It had been dry for years before anyone thought of digging deeper, and then it was easy.</p><p>The water is good, they say, though it tastes of iron in summer.</p></div></div>",
)

OTHER = (
    "<nav><ul><li><a href='/'>Home</a></li><li><a href='/news'>News</a></li><li><a href='/about'>About</a></li></ul></nav>",
    "<div class='menu navigation navbar'><a href='/'>Start</a> <a href='/map'>Map</a></div>",
    "<div id='nav' role='navigation'><ul class='breadcrumb breadcrumbs'><li><a href='/'>Home</a></li><li>Archive</li></ul></div>",
    "<header><div class='logo'>The Daily Example</div><p>News since a long time ago, from here and there.</p></header>",
    "<div class='header masthead top' role='banner'><h1>Example Times</h1><p>All that happened, and some that did not.</p></div>",
    "<footer><p>&copy; Example Times. All rights reserved, and some wrongs too.</p><a href='/imprint'>Imprint</a></footer>",
    "<footer>&copy; example.org &middot; The words at the end of the page.</footer>",
    "<div id='footer' class='footer copyright legal' role='contentinfo'><p>Printed on screens by the Example company.</p></div>",
    "<aside><h3>Most read</h3><ul><li><a href='/1'>Cats</a></li><li><a href='/2'>Dogs</a></li></ul><p>These were the stories that readers liked most this week.</p></aside>",
    "<div class='sidebar side widget' role='complementary'><h4>Weather</h4><p>Rain later, with wind from the west and little sun.</p></div>",
    "<div class='ad'>Buy two lamps and pay for both. Offer ends at midnight.</div>",
    "<div class='ads advert advertisement'><p>The best shoes you will ever lose. Order today and walk tomorrow.</p></div>",
    "<div class='sponsored promo promotion banner'><p>Presented by a friend of ours who sells insurance to the careful.</p></div>",
    "<div class='cookie consent notice' role='alert'><p>We use cookies to remember that you do not like cookies.</p><button>Accept</button></div>",
    "<div id='cookie-banner' class='gdpr privacy popup modal overlay'><p>Your privacy matters to us and to our many partners.</p></div>",
    "<div class='notice alert warning message'>This site will be closed for repairs on Sunday night.</div>",
    "<form action='/s'><label>Search</label><p>Type a word and press the button to find pages.</p><select><option>All</option></select></form>",
    "<div class='newsletter subscribe signup login'><p>Get our letter every morning, before you are awake.</p><form><button>Join</button></form></div>",
    "<div class='comments comment-list'><div class='comment'><p>I was there and it was nothing like this at all, honestly.</p></div><div class='comment reply'><p>Great read, thank you!</p></div></div>",
    "<section id='comments' class='discussion responses'><h3>Comments</h3><article class='comment'><p>First of all, the writer has never seen a river.</p></article></section>",
    "<ol class='comments replies'><li class='comment'><p>My uncle says the same, and he is usually wrong.</p></li></ol>",
    "<div class='share social sharing'><a href='/f'>Share</a> <a href='/m'>Mail</a></div>",
    "<div class='related recommended more'><h3>Read next</h3><ul><li><a href='/3'>Bees</a></li></ul></div>",
    "<div><a href='/a'>Earlier</a> <a href='/b'>Later</a></div>",
    "<section class='comments'><p>I have lived beside this river for forty years, and I can tell you that the water was higher when I was a child.</p></section>",
    "<div class='comment'><p>What the article leaves out is that the fields were drained on purpose, as anybody who asked the farmers would know.</p></div>",
    "<div class='notice'><p>Because of work on our computers, some pages may load slowly or not at all between Friday evening and Sunday noon.</p></div>",
    "<div class='ad'><p>Our mattresses are made by people who sleep on them, and you can send yours back within a hundred nights if you wake up.</p></div>",
    "<div class='sidebar'><p>The writer of this column lives in the hills with two dogs and has written about rivers, roads and railways since youth.</p></div>",
    "<dialog><p>Do you want to stay on this page for ever?</p></dialog>",
)
